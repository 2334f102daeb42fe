"""Language of texts by string kernels.

The kernel of two texts is the share of byte runs of one to three bytes that occur
in both. Kernel ridge regression, one language against the rest, is fitted on a
bounded sample with some of its texts as Nystroem landmarks; texts are scored in
batches by products of presence, landmark and weight matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import sized_broadcast
from quarry.session import materialize

# Bounds of the training sample: rows, landmarks among them, and characters of a sampled text.
SAMPLE_ROWS, LANDMARKS, SAMPLE_CHARACTERS = 1_600, 160, 20_000
# Rows of one language at most; up to a thousand, Spark drops the rest before it groups them.
LANGUAGE_ROWS = 1_000
RIDGE = 1e-2
UNDETERMINED = "und"
_BATCH = 128


def spectrum(text: str) -> np.ndarray:
    """Distinct runs of one to three bytes of the lower-cased text, as sorted numbers."""
    b = np.frombuffer(text.lower().encode(errors="replace"), np.uint8).astype(np.uint32)
    pairs = b[:-1] | b[1:] << np.uint32(8)
    return np.unique(np.concatenate([b, pairs, pairs[:-1] | b[2:] << np.uint32(16)]))


@dataclass
class LanguageModel:
    """Byte runs of the landmarks, which landmark holds which, and the weights of each language."""
    languages: list[str]
    runs: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, texts: list[str]) -> np.ndarray:
        """Normalised kernel of every text with every landmark."""
        present, norm = np.zeros((len(texts), len(self.runs)), np.float32), np.ones(len(texts))
        for i, text in enumerate(texts):
            own = spectrum(text)
            norm[i] = max(1, len(own))
            at = np.minimum(np.searchsorted(self.runs, own), len(self.runs) - 1)
            present[i, at[self.runs[at] == own]] = 1
        return present @ self.landmarks / np.sqrt(norm)[:, None]

    def classify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The best language of each text, and its share of all languages' exponential scores."""
        scores = np.exp(4 * np.clip(self.kernel(texts) @ self.weights, -2, 2))
        return [self.languages[i] for i in scores.argmax(axis=1)], scores.max(axis=1) / scores.sum(axis=1)


def fit(texts: list[str], languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on texts whose languages alternate, so that the first ``landmarks`` cover all."""
    names, spectra = sorted(set(languages)), [spectrum(t) for t in texts[:landmarks]]
    runs = np.unique(np.concatenate(spectra))
    held = np.zeros((len(runs), len(spectra)), np.float32)
    for j, own in enumerate(spectra):
        held[np.searchsorted(runs, own), j] = 1 / np.sqrt(len(own))
    model = LanguageModel(names, runs, held, np.zeros((len(spectra), len(names))))
    kernel = np.concatenate([model.kernel(texts[i:i + _BATCH]) for i in range(0, len(texts), _BATCH)]).astype(float)
    target = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    ridge = RIDGE * len(texts) * (kernel[:len(spectra)] + kernel[:len(spectra)].T) / 2
    model.weights = np.linalg.lstsq(kernel.T @ kernel + ridge + 1e-6 * np.eye(len(spectra)), kernel.T @ target, rcond=None)[0]
    return model


def train_language_model(labelled: DataFrame, rows: int = SAMPLE_ROWS, landmarks: int = LANDMARKS,
                         characters: int = SAMPLE_CHARACTERS) -> LanguageModel | None:
    """Fit on at most ``rows`` rows of ``text`` and ``lang``, equally many per language; None without any.

    Only texts with a letter and at most ``characters`` characters are sampled. Rows are
    picked by a hash of ``doc_id``, so the same table gives the same model.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}")
                            & (F.length("text") <= characters)).select("doc_id", "lang", "text")
    # Picked by id first, so that no text is moved but those of the sample. Of a large language only ids with low
    # hashes, several times as many as wanted, are put in order.
    per_language = min(rows, LANGUAGE_ROWS)
    ids = usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("mark"))
    sizes = materialize(ids.groupBy("lang").agg(F.count("*").alias("n")), "language-sizes")
    low = F.col("mark") / 2.0**64 + 0.5 < 4.0 * per_language / F.col("n")
    order = Window.partitionBy("lang").orderBy("mark", "doc_id")
    ids = ids.join(sized_broadcast(sizes), "lang").where(low).withColumn("turn", F.row_number().over(order)).where(
        F.col("turn") <= per_language)
    picked = ids.orderBy("turn", "lang").limit(rows).collect()
    if not picked:
        return None
    chosen = labelled.sparkSession.createDataFrame([(r["doc_id"],) for r in picked], "doc_id long").distinct()
    found = {(r["doc_id"], r["lang"]): r["text"] for r in usable.join(F.broadcast(chosen), "doc_id", "left_semi").collect()}
    sample = [(found[r["doc_id"], r["lang"]], r["lang"]) for r in picked]
    return fit(*map(list, zip(*sample)), landmarks)


def _identify(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for at in range(0, len(lettered) if model else 0, _BATCH):
                rows = lettered[at:at + _BATCH]
                best, scores[rows] = model.classify([texts[i] for i in rows])
                for i, name in zip(rows, best):
                    names[i] = name
            has_letters = np.zeros(len(texts), bool)
            has_letters[lettered] = True
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores), pa.array(has_letters)],
                                  ["doc_id", "lang_pred", "score", "has_letters"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``lang_pred``, its ``score`` from 0 to 1 and ``has_letters`` for every document's whole text.

    A text that is null or has no letter is undetermined (``und``, score 0), as is every text
    without a model. Only ``doc_id`` and ``text`` are read; one row per input row.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _identify(model), "doc_id long, lang_pred string, score double, has_letters boolean")
