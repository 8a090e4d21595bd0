"""Language identification in two steps: the language family, then the language within it.

Linear support vector machines over hashed word and character n-gram features tell each family
from the rest; inside a family, one machine per pair of languages votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.training_sample import labelled_sample
from lotlens.llm.word_features import BUCKETS, WordScores, text_features

SAMPLE_ROWS = 2000  # documents per language that the models are fitted on, at most
UNKNOWN = "und"

# Language codes of each family; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ca", "ro", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "indic": ("hi", "bn", "ur", "pa", "mr", "gu", "ne"),
    "semitic": ("ar", "he", "mt", "am"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
    "uralic": ("fi", "et", "hu"),
}
_FAMILY_OF = {code: name for name, codes in FAMILIES.items() for code in codes}


@dataclass
class LanguageModel:
    """Families with their languages, and one column of ``weights`` per machine.

    Columns: a machine per family (when there are two or more), then one per pair in ``pairs``.
    """

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def decide(self, margins: np.ndarray) -> tuple[str, float]:
        """Language and confidence (0 to 1) from one text's margins."""
        chance = lambda m: 1 / (1 + np.exp(-np.clip(3 * m, -30, 30)))
        names = list(self.families)
        own = margins[:len(names)] if len(names) > 1 else np.array([10.0])
        best = int(own.argmax())
        votes = {code: [0, 1.0] for code in self.families[names[best]]}
        for (a, b), margin in zip(self.pairs, margins[len(margins) - len(self.pairs):]):
            if a in votes:
                votes[a if margin >= 0 else b][0] += 1
                votes[a][1] = min(votes[a][1], chance(margin))
                votes[b][1] = min(votes[b][1], chance(-margin))
        code = max(votes, key=lambda c: votes[c])
        return code, float(chance(own[best]) * votes[code][1])


def _machine(features: list, signs: np.ndarray, epochs: int = 4, seed: int = 11) -> np.ndarray:
    """Weights of a linear support vector machine, by hinge-loss gradient steps; no bias."""
    weights = np.zeros(BUCKETS, np.float32)
    rng = np.random.default_rng(seed)
    for epoch in range(epochs):
        step = 1.0 - epoch / epochs
        for i in rng.permutation(len(features)):
            buckets, shares = features[i]
            if len(buckets) and signs[i] * (weights[buckets] @ shares) < 1:
                weights[buckets] += signs[i] * step * shares / (shares @ shares)
        weights *= 0.98
    return weights


def train(rows: list[tuple[str | None, str]]) -> LanguageModel:
    """Fit on (text, language) rows."""
    features = [text_features(text) for text, _ in rows]
    codes = np.array([code for _, code in rows], dtype=object)
    families: dict[str, list[str]] = {}
    for code in sorted(set(codes.tolist())):
        families.setdefault(_FAMILY_OF.get(code.lower()[:2], code), []).append(code)
    pairs = [p for members in families.values() for p in combinations(members, 2)]
    columns = []
    if len(families) > 1:
        columns = [_machine(features, np.where(np.isin(codes, members), 1, -1)) for members in families.values()]
    for a, b in pairs:
        at = np.flatnonzero((codes == a) | (codes == b))
        columns.append(_machine([features[i] for i in at], np.where(codes[at] == a, 1, -1)))
    return LanguageModel(families, pairs, np.column_stack(columns) if columns else np.zeros((BUCKETS, 1), np.float32))


def fit(docs: DataFrame, max_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang") -> LanguageModel:
    """Fit on at most ``max_rows`` documents per language; rows without a language are left out."""
    return train(labelled_sample(docs, docs.select(id_col, lang_col), max_rows, id_col, text_col, lang_col))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from whole texts.

    A null text, or one without any letter, is ``und`` with score 0, and so is every text when
    the model has seen no language.  All rows and their other columns come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordScores(shared.value.weights)
        for texts in batches:
            found = [shared.value.decide(words.score(t)) if shared.value.families else (UNKNOWN, 0.0) for t in texts]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    df = docs.withColumn("__decided", decide(F.col(text_col)))
    return (df.withColumn("lang_pred", F.when(letters, F.col("__decided.lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(letters, F.col("__decided.score")).otherwise(0.0)).drop("__decided"))
