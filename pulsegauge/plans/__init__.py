"""End-to-end jobs over a folder holding ``posts``, ``interactions`` and ``accounts``.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write
tables put them in a fresh folder under the session's shared checkpoint folder.
"""
