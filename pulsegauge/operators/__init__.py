"""DataFrame operators.

* ``engagement`` - counted reactions, per-post engagement, distinct engagers, author summary, top posts.
* ``stats`` - centre, spread and shape of per-post counts, in one aggregation per profile.
* ``outliers`` - Tukey fences from exact quartiles and a fixed cutoff.
* ``inference`` - Pearson correlation and paired, Student and Welch t-tests.
* ``ranks`` and ``resampling`` - rank correlation, and intervals for medians, correlation and model rates.
* ``survival`` - how fast posts reach a number of likes.
* ``audiences`` and ``bursts`` - influence of accounts, shared audiences, runs of reactions.
* ``summaries`` - stored daily summaries that answer quantiles for any period.
* ``features`` - content length, split, point-in-time prior engagement, labels, the feature table.
* ``model`` and ``evaluation`` - the popularity logistic regression and its held-out metrics.
* ``segments`` - author country, author group and month of publication.
* ``validation`` and ``snapshot`` - data-quality checks and engagement as known at a moment.
* ``skew`` - joins to one-row-per-key tables with hot keys split over several tasks.
"""
