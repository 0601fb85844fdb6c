"""venuelens: score, encode, model and audit restaurant drops with Spark.

The library turns raw drops of partner and prospect outlets (one wide row per
place record) and their menu lines into:

* prepared tables (geography, cuisine, tenure, menu price, ratings),
* a scorecard that measures how far each partner's orders and customers lean
  towards high-income deciles, with a quantile rank,
* a scaled numeric feature matrix with a stored encoder,
* boosted-tree regressors of the score, evaluated out of fold,
* k-means segments of the whole population and their profiles,
* audits that compare two drops.

Everything is a DataFrame-to-DataFrame function; fitted state is stored with
Spark writers so that later jobs and new sessions can reuse it.
"""

__version__ = "0.1.0"
