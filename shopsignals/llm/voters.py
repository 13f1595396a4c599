"""Cheap, noisy labeling functions for toxicity: word lists, regexes and mined lexicons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, sqrt

from shopsignals.llm.tasks import Columns, map_texts
from shopsignals.llm.words import (
    KeyIndex,
    Spans,
    mark_run_starts,
    mix64,
    split_terms,
    hash_terms,
)

# Common abusive terms, by category and language.
ABUSIVE_WORDS = {
    "insults": "idiot idiots moron morons imbecile fool loser losers clown jerk dimwit cretin",
    "contempt": "stupid dumb pathetic worthless useless disgusting brainless despicable vile",
    "dehumanising": "scum trash garbage filth vermin parasite parasites subhuman degenerate",
    "profanity": "fuck fucking shit bullshit bitch bastard asshole crap dickhead",
    "german": "dummkopf vollidiot trottel abschaum arschloch versager scheiße erbärmlich",
    "french": "imbécile crétin abruti connard ordure salaud merde minable",
    "spanish": "idiota imbécil estúpido gilipollas escoria cabrón mierda asqueroso",
}
# RE2 patterns for hostile phrases.
HOSTILE_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but an?|a (?:complete|total)) ",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will) (?:kill|hurt|destroy|beat) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
}
# Patterns for an agitated tone. These can also match non-toxic text.
TONE_PATTERNS = {
    "masked_word": r"[A-Za-z][*#]{2,}[a-z]",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!",
}

# A lexicon is keyed on either whole words or word prefixes of the given length in bytes.
WHOLE_WORD = 0
KEY_KINDS = (WHOLE_WORD, 4, 5, 6, 7, 8)

_WILSON_Z_SCORE = 2.5
_MIN_DOCUMENTS = 3
_DENSITY_THRESHOLD = 0.005


@dataclass(frozen=True)
class Lexicon:
    """A set of words or word prefixes, indexed by a single kind of key."""

    name: str
    kind: int
    index: KeyIndex

    def hits(self, terms: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching terms and of their lexicon entries."""
        return self.index.find(_get_term_keys(terms, self.kind))


@dataclass(frozen=True)
class LabelingFunctions:
    """Built-in and ``mined`` labeling functions. Each one votes toxic or abstains."""

    listed: Sequence[Lexicon]
    mined: Sequence[Lexicon]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in bitmask order."""
        lexicon_names = [lexicon.name for lexicon in (*self.listed, *self.mined)]
        return [
            *lexicon_names,
            "mined_twice",
            "mined_densely",
            *HOSTILE_PATTERNS,
            *TONE_PATTERNS,
        ]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text, with a bit set for each labeling function that votes toxic."""
        terms = split_terms(texts)
        builtin_hits, mined_hits = (
            [terms.count_per_text(lexicon.hits(terms)[0]) for lexicon in lexicons]
            for lexicons in (self.listed, self.mined)
        )
        max_mined_hits = np.max(mined_hits, axis=0)
        votes = [hits > 0 for hits in builtin_hits + mined_hits]
        votes += [
            max_mined_hits > 1,
            max_mined_hits > _DENSITY_THRESHOLD * terms.counts,
        ]
        for pattern in (HOSTILE_PATTERNS | TONE_PATTERNS).values():
            votes.append(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            )
        return np.column_stack(votes) @ (1 << np.arange(len(votes)))


def get_builtin_lexicons() -> list[Lexicon]:
    """Return a lexicon for each built-in word list."""
    return [
        Lexicon(name, WHOLE_WORD, KeyIndex(hash_terms(ABUSIVE_WORDS[name])))
        for name in ABUSIVE_WORDS
    ]


def mine_lexicons(examples: DataFrame, max_entries: int) -> list[Lexicon]:
    """Build one lexicon per key kind from the words and prefixes in ``text`` that predict ``target``.

    A key's support is its number of distinct (word, document) pairs. A key qualifies if the Wilson
    lower bound on the toxic rate of those pairs is closer to 1 than to the base rate over all
    documents. The ``max_entries`` qualifying keys with the highest support are kept.
    """
    base_rate = examples.agg(avg("target")).first()[0] or 0.0
    schema = "kind int, key bigint, toxic double, uses bigint, documents bigint"
    partial_counts = map_texts(
        examples.select("text", "target"), _evidence, schema, piece_bytes=4 << 20
    )
    totals = partial_counts.groupBy("kind", "key").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "uses", "documents"))
    )
    candidates = totals.filter(
        (col("documents") >= _MIN_DOCUMENTS)
        & (_wilson_lower_bound(col("toxic"), col("uses")) > (1 + base_rate) / 2)
    )
    top_entries = (
        candidates.orderBy(desc("uses"), "kind", "key").limit(max_entries).toArrow()
    )
    kinds = top_entries["kind"].to_numpy()
    keys = top_entries["key"].to_numpy().view(np.uint64)
    return [
        Lexicon(f"mined_{kind}", kind, KeyIndex(keys[kinds == kind]))
        for kind in KEY_KINDS
    ]


def _get_term_keys(terms: Spans, kind: int) -> np.ndarray:
    return terms.hashes if kind == WHOLE_WORD else terms.stems(kind)


def _evidence(batch: pa.RecordBatch) -> Columns:
    terms = split_terms(batch["text"])
    targets = batch["target"].to_numpy()
    term_doc_hashes = terms.hashes + mix64(terms.owners.astype(np.uint64))
    order = np.argsort(term_doc_hashes)
    distinct_indices = np.sort(order[mark_run_starts(term_doc_hashes[order])])
    parts = []
    for kind in KEY_KINDS:
        keys = _get_term_keys(terms, kind)
        order = distinct_indices[keys[distinct_indices] != 0]
        order = order[np.argsort(keys[order], kind="stable")]
        keys = keys[order]
        doc_indices = terms.owners[order]
        is_new_key = mark_run_starts(keys)
        group_ids = np.cumsum(is_new_key) - 1
        parts.append(
            {
                "kind": np.full(is_new_key.sum(), kind),
                "key": keys[is_new_key].view(np.int64),
                "toxic": np.bincount(group_ids, targets[doc_indices]),
                "uses": np.bincount(group_ids),
                "documents": np.bincount(
                    group_ids[is_new_key | mark_run_starts(doc_indices)]
                ),
            }
        )
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z = _WILSON_Z_SCORE
    margin = z * sqrt(successes * (trials - successes) / trials + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
