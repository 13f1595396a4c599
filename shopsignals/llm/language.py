"""Language identification with unigram models that marginalise over all segmentations.

Each language assigns a probability to every subword piece in a fixed vocabulary. A word's
likelihood is the sum over its segmentations (Kudo, ACL 2018), computed with the forward algorithm,
and a text's likelihood is the product over its words. Training counts the words in all labelled
texts once, then runs expectation maximisation over the table of distinct words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.lattice import Lattice, PieceTrie
from shopsignals.llm.steps import settle
from shopsignals.llm.tasks import Columns, map_texts, pieces, with_text_columns
from shopsignals.llm.words import Spans, split_terms

UNDETERMINED = "und"
# Limits the broadcast model to 100 MB with a vocabulary of 50,000 pieces.
MAX_LANGUAGES = 500

# Words are deduplicated within batches of this size, so each is processed once per batch.
_TEXT_BATCH_BYTES = 8 << 20
# Size budget per lattice: total word bytes times the number of languages.
_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Language log-priors and the log-probability of each piece (row) per language (column)."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text (row) in each language (column)."""
        terms, words, word_ids = _distinct_words(texts)
        word_scores = np.zeros((len(self.languages), len(words)), np.float32)
        for chunk in pieces(words, _LATTICE_CELLS // len(self.languages)):
            lattice = Lattice(self.trie, words[chunk])
            word_scores[:, chunk] = lattice.log_likelihoods(
                self.log_pieces[lattice.pieces]
            ).T
        return np.column_stack(
            [
                np.bincount(terms.owners, scores[word_ids], len(texts))
                for scores in word_scores
            ]
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language and its posterior probability."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, posterior, 0.0),
        }


def fit_languages(
    docs: DataFrame, trie: PieceTrie, iterations: int = 3, smoothing: float = 0.01
) -> LanguageModel:
    """Fit per-language piece probabilities from the ``text`` and ``lang`` columns.

    Rows with a null in either column are ignored, and duplicate rows are each counted. Each
    distribution is mixed with a uniform one with weight ``smoothing``, so unseen pieces favour no
    language. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select("lang", "text").dropna()
    lang_counts = sorted(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    priors = np.array([count for _, count in lang_counts], float)
    uniform = np.full(
        (len(trie.pieces), len(lang_counts)), 1 / len(trie.pieces), np.float32
    )
    model = LanguageModel(
        trie,
        [lang for lang, _ in lang_counts],
        np.log(priors / priors.sum()),
        np.log(uniform),
    )

    schema = "lang string, word string, count bigint"
    partial_counts = map_texts(
        labelled, _count_words, schema, piece_bytes=_TEXT_BATCH_BYTES
    )
    word_counts = settle(
        partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    for _ in range(iterations):
        counts = _expected_piece_counts(word_counts, model)
        probs = (1 - smoothing) * counts / counts.sum(axis=0).clip(
            min=1
        ) + smoothing * uniform
        model = LanguageModel(trie, model.languages, model.log_priors, np.log(probs))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based on each row's full ``text``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language whose name sorts first. All rows are preserved, including
    duplicates, and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        piece_bytes=_TEXT_BATCH_BYTES,
    )


def _distinct_words(texts: pa.Array) -> tuple[Spans, pa.Array, np.ndarray]:
    """Return the term spans, the distinct space-prefixed words, and each term's word index."""
    terms = split_terms(texts, digits=False)
    encoded = terms.to_arrow().dictionary_encode()
    words = pc.binary_join_element_wise("", encoded.dictionary.cast(pa.string()), " ")
    return terms, words, encoded.indices.to_numpy()


def _count_words(batch: pa.RecordBatch) -> Columns:
    terms, words, word_ids = _distinct_words(batch["text"])
    languages = batch["lang"].dictionary_encode()
    lang_ids = languages.indices.to_numpy().astype(np.int64)[terms.owners]
    packed_keys, counts = np.unique(lang_ids << 32 | word_ids, return_counts=True)
    return {
        "lang": languages.dictionary.take(packed_keys >> 32),
        "word": words.take(packed_keys & 0xFFFFFFFF),
        "count": counts,
    }


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected piece counts per language over all word segmentations (E-step)."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batch: pa.RecordBatch) -> Columns:
        local_model = broadcast_model.value
        lattice = Lattice(local_model.trie, batch["word"])
        lang_ids = pc.index_in(
            batch["lang"], pa.array(local_model.languages)
        ).to_numpy()
        cells = lattice.pieces * len(local_model.languages) + lang_ids[lattice.words]
        posteriors = lattice.edge_posteriors(local_model.log_pieces.ravel()[cells])
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        counts = np.bincount(
            inverse, posteriors * batch["count"].to_numpy()[lattice.words]
        )
        return {"cell": unique_cells, "uses": counts}

    partial_counts = map_texts(
        word_counts, count_pieces, "cell bigint, uses double", "word", _LATTICE_CELLS
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.destroy()
    piece_counts = np.zeros_like(model.log_pieces)
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts
