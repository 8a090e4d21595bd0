"""A bounded sample of labelled texts to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int, id_col: str, text_col: str,
                    label_col: str) -> list[tuple[str | None, object]]:
    """At most ``max_rows`` (text, label) pairs per label, chosen by a hash of the id.

    ``labels`` holds ``id_col`` and ``label_col``; null labels are left out.  Of texts that share an id
    the smallest counts, so a repeated id cannot make the sample larger.
    """
    named = labels.select(F.col(id_col).alias("__id"), F.col(label_col).alias("__label")).where("__label is not null and __id is not null")
    kinds = [r[0] for r in named.select("__label").distinct().orderBy("__label").collect()]
    rows = []
    for kind in kinds:
        # The chosen ids are bounded by max_rows, so they can be broadcast.
        chosen = named.where(F.col("__label") == F.lit(kind)).orderBy(F.xxhash64("__id"), "__id").limit(max_rows)
        rows.append(chosen)
    if not rows:
        return []
    chosen = rows[0]
    for more in rows[1:]:
        chosen = chosen.union(more)
    texts = docs.select(F.col(id_col).alias("__doc"), F.col(text_col).alias("__text"))
    found = (texts.join(F.broadcast(chosen.distinct()), F.col("__doc") == F.col("__id"))
             .groupBy("__id", "__label").agg(F.min("__text").alias("__text")))
    return [(r["__text"], r["__label"]) for r in sorted(found.collect(), key=lambda r: (r["__id"], r["__label"]))]
