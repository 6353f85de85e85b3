"""The language of each word and document, by a linear-chain conditional random field.

A word's features are itself (the lexicon), its letter trigrams, and its first
and last three letters; transitions between the languages of neighbouring words
are learned as well. Forward-backward gives each word's probabilities, also in
text that switches between languages, and a document's language is the one with
most expected words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from .folds import in_fold
from .tables import hashed_sample, schema_with, table
from .words import NO_LETTER, Words, mix, pieces

FEATURE_BITS = 16
#: Words of one chain; a longer text has several.
CHAIN_WORDS = 48
#: Most texts of each language that the driver receives for training, and most chains made of them.
TEXTS = 400
CHAINS = 3_000
UNDETERMINED = "und"


def _codes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature codes of each distinct word, their numbers, and which distinct word each word is."""
    _, at, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    begin, size = words.start[at], words.end[at] - words.start[at]
    room = size + 2  # a blank on either side
    ends = np.cumsum(room)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - room, room)
    inside = (place > 0) & (place <= np.repeat(size, room))
    letter = np.full(len(place), 32, np.uint64)
    letter[inside] = words.data[(np.repeat(begin, room) + place - 1)[inside]]
    three = letter[:-2] | letter[1:-1] << np.uint64(8) | letter[2:] << np.uint64(16)
    tri = np.flatnonzero(place[:-2] + 2 < np.repeat(room, room)[:-2]) if len(place) else np.zeros(0, int)
    owner = np.repeat(np.arange(len(size)), size)  # a word has as many trigrams as letters
    first, last = ends - room, ends - 1
    span = np.minimum(size, 3)
    affix = lambda a, b: sum((np.where(a + k < b, letter[np.minimum(a + k, len(letter) - 1)], 0).astype(np.uint64)
                              << np.uint64(8 * k) for k in range(4)), np.zeros(len(a), np.uint64))
    if not len(size):
        return np.zeros(0, np.int64), size, which
    kinds = [(three[tri], 1 << 40), (affix(first, first + span + 1), 2 << 40),
             (affix(last - span, last + 1), 3 << 40), (words.hashes()[at] >> np.uint64(8), 7 << 56)]
    codes = [mix(v ^ np.uint64(salt)) >> np.uint64(64 - FEATURE_BITS) for v, salt in kinds]
    order = np.argsort(np.concatenate([owner, *([np.arange(len(size))] * 3)]), kind="stable")
    return np.concatenate(codes)[order].astype(np.int64), size + 3, which


def _emissions(weights: np.ndarray, codes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Summed weights of each distinct word's features, by language."""
    return np.add.reduceat(weights[codes], np.cumsum(n) - n) if len(n) else np.zeros((0, weights.shape[1]))


def forward_backward(emit: np.ndarray, length: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities, and summed ones of neighbouring pairs, of chains (chain, word, language).

    Words from ``length`` on do not count.
    """
    chains, steps, labels = emit.shape
    local = np.exp(emit - emit.max(axis=2, keepdims=True))
    step = np.exp(trans)
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        now = (back[:, t + 1] * local[:, t + 1]) @ step.T
        now /= now.sum(axis=1, keepdims=True)
        back[:, t] = np.where((t + 1 < length)[:, None], now, 1)
    state = ahead * back
    state /= state.sum(axis=2, keepdims=True)
    right = back[:, 1:] * local[:, 1:]
    scale = np.einsum("cti,ij,ctj->ct", ahead[:, :-1], step, right, optimize=True)
    counted = (np.arange(1, steps) < length[:, None]) / scale
    pairs = step * np.einsum("cti,ctj,ct->ij", ahead[:, :-1], right, counted, optimize=True)
    return state, pairs


@dataclass
class Tagger:
    languages: list[str]
    weights: np.ndarray
    trans: np.ndarray

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Probabilities (word, language); texts are chains of at most CHAIN_WORDS words."""
        codes, n, which = _codes(words)
        emit = _emissions(self.weights, codes, n)[which]
        count = words.counts()
        chains = -(-count // CHAIN_WORDS)
        owner = np.repeat(np.arange(len(count)), chains)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)
        first = words.first[owner] + part * CHAIN_WORDS
        length = np.minimum(words.first[owner + 1] - first, CHAIN_WORDS)
        out = np.empty((len(emit), len(self.languages)))
        for some in np.array_split(np.argsort(length, kind="stable"), len(owner) // 4096 + 1):
            if len(some):
                at = np.arange(length[some].max())
                inside = at < length[some, None]
                place = np.where(inside, first[some, None] + at, first[some, None])
                state, _ = forward_backward(emit[place], length[some], self.trans)
                out[place[inside]] = state[inside]
        return out


def fit(texts: list[tuple[str, str]], chains: int = CHAINS, rounds: int = 120, rate: float = 0.05,
        decay: float = 1e-5, seed: int = 1) -> Tagger:
    """Train on (text, language) rows.

    A training chain joins runs of 4 to 24 words of random texts, so that it
    switches between languages; each word has the language of its text.
    """
    languages = sorted({lang for _, lang in texts})
    weights, trans = np.zeros((1 << FEATURE_BITS, max(len(languages), 1))), np.zeros((len(languages),) * 2)
    words = Words(pa.array([t for t, _ in texts], pa.string()), lower=True, gaps=NO_LETTER)
    full = np.flatnonzero(words.counts() > 0)
    if len(languages) < 2 or not len(full):
        return Tagger(languages, weights, trans)
    made = np.random.default_rng(seed)
    label_of = np.searchsorted(languages, [lang for _, lang in texts])
    by_label = [rows for k in range(len(languages)) if len(rows := full[label_of[full] == k])]
    place, truth = np.empty((chains, CHAIN_WORDS), np.int64), np.empty((chains, CHAIN_WORDS), np.int64)
    for c in range(chains):
        at = 0
        while at < CHAIN_WORDS:
            text = made.choice(by_label[made.integers(len(by_label))])
            n = words.first[text + 1] - words.first[text]
            begin = made.integers(n)
            take = min(int(made.integers(4, 25)), n - begin, CHAIN_WORDS - at)
            place[c, at:at + take] = words.first[text] + begin + np.arange(take)
            truth[c, at:at + take] = label_of[text]
            at += take
    codes, n, which = _codes(words)
    ends = np.cumsum(n)
    gold = np.eye(len(languages))[truth]
    squares = [np.full(weights.shape, 1e-8), np.full(trans.shape, 1e-8)]
    for _ in range(rounds):
        some = made.choice(chains, min(chains, 256), replace=False)
        seen, inverse = np.unique(which[place[some]].ravel(), return_inverse=True)
        size = n[seen]
        own = codes[np.arange(size.sum()) + np.repeat(ends[seen] - np.cumsum(size), size)]
        emit = _emissions(weights, own, size)[inverse].reshape(len(some), CHAIN_WORDS, -1)
        state, pairs = forward_backward(emit, np.full(len(some), CHAIN_WORDS), trans)
        wrong = (state - gold[some]).reshape(-1, len(languages))
        by_word = np.stack([np.bincount(inverse, wrong[:, k], len(seen)) for k in range(len(languages))], axis=1)
        spread = np.repeat(by_word, size, axis=0)
        slope = np.stack([np.bincount(own, spread[:, k], len(weights)) for k in range(len(languages))], axis=1)
        real = np.zeros(trans.shape)
        np.add.at(real, (truth[some, :-1], truth[some, 1:]), 1)
        for value, move, square in zip((weights, trans), (slope, pairs - real), squares):
            move = move / len(some) + decay * value
            square += move**2
            value -= rate * 4 * move / np.sqrt(square)
    return Tagger(languages, weights.astype(np.float32), trans)


def train(docs: DataFrame, texts: int = TEXTS) -> Tagger:
    """A tagger from the ``text`` and non-null ``lang`` of ``docs``.

    At most ``texts`` texts of each language are used, chosen by a hash of their ids.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    languages = [r["lang"] for r in known.select("lang").distinct().collect()]
    rows = []
    for lang in sorted(languages):
        own = hashed_sample(known.where(F.col("lang") == lang), texts)
        rows += [(r["text"], lang) for r in own.select("text").collect()]
    return fit(rows)


def identify(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the expected share of words in that language.

    Null texts and texts without letters are ``und`` with score 0. ``switches``
    counts neighbouring words of different most likely languages.
    """
    new = {"lang_pred": StringType(), "score": DoubleType(), "switches": LongType()}
    names = [c for c in docs.columns if c not in new]
    docs = docs.select(*names)
    known = np.array([*tagger.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            words = Words(batch.column("text"), lower=True, gaps=NO_LETTER)
            # All characters beyond ASCII are taken as parts of words, but a text of dashes or symbols has no language.
            lettered = pa.compute.match_substring_regex(batch.column("text").fill_null(""), r"\p{L}").to_numpy(False)
            count = words.counts()
            best, share, switches = np.full(len(count), len(known) - 1), np.zeros(len(count)), np.zeros(len(count), np.int64)
            if len(words.start) and tagger.languages:
                state = tagger.word_probabilities(words)
                total = np.concatenate([np.zeros((1, state.shape[1])), np.cumsum(state, axis=0)])
                expected = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(count, 1)[:, None]
                best = np.where(lettered, expected.argmax(axis=1), best)
                share = np.where(lettered, np.clip(expected.max(axis=1), 0, 1), 0.0)
                top = state.argmax(axis=1)
                text = np.repeat(np.arange(len(count)), count)
                switches = np.bincount(text[1:][(top[1:] != top[:-1]) & (text[1:] == text[:-1])], minlength=len(count))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(known[best].tolist(), pa.string()), pa.array(share), pa.array(switches)],
                [*names, *new])
    return docs.mapInArrow(run, schema_with(docs, **new))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language; one id in four is held out from training."""
    docs = table(spark, root, "documents")
    held_out = in_fold("doc_id", 4, 2)
    tagger = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), tagger).drop("text")
