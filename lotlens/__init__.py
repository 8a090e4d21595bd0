"""lotlens: price commodity lots from their purchase history, on Spark.

Stages: build the purchase history (``operators.master``, ``plans.loads``),
derive point-in-time features (``operators.entity``, ``operators.market``), fill
gaps (``operators.impute``), train per-segment price models (``ml``,
``plans.model_jobs``) and score and rank offered lots (``plans.offer_jobs``).
Streams live in ``streaming``; every job under ``plans`` takes ``(spark, folder)``.
"""

__version__ = "0.1.0"
