"""Toxic spans by a linear-chain conditional random field (CRF) over the words of a text.

Every word is clean or toxic. Its features are the word itself, its first and last letters and its
length; the chain adds how likely toxic words follow each other. The forward-backward recursion gives
each word its probability of being toxic in context. Words above one half form the offending spans,
and the document's score is a logistic function of its expected number of toxic words and of its
most toxic word.

Training needs labelled words, but labels come per document. A feature that occurs in several toxic
documents and hardly in clean ones marks the words that have it, in toxic documents, as toxic.

The model is fitted on the driver from a sample of at most SAMPLE_DOCS labelled documents per class;
every text is scored whole, in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.llm import words
from kennel.llm.storage import stored
from kennel.llm.workers import map_batches

SAMPLE_DOCS = 2000
SAMPLE_CHARS = 6_000_000
# Of a longer text, as many pieces of equal length from all over it are learnt from.
LEARNT_CHARS, PIECES = 20_000, 20
# Words whose features are worked out at once, in bytes of text; they take some 60 times as much memory.
RUN_BYTES = 1 << 18
BUCKET_BITS = 18
# A feature marks words as toxic if at least this share of the documents with it are toxic, and if
# chance would make so few of all features look like this.
MARK_SHARE = 0.97
MARK_CHANCE = 0.1
STEPS = 40
LANES = 512
PREFIXES, SUFFIXES = (3, 4, 5, 6), (4, 5)
_EDGE = np.isin(np.arange(256), list(b".,;:!?\"'()[]{}*#&%$|-"))


class TextWords:
    """The words of many texts, laid end to end.

    begins and stops bound each word in data, the bytes of all texts; text_ends and ends are the n+1
    offsets of the texts among bytes and among words.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_ends = words.text_bytes(texts)
        self.begins, self.stops, self.ends = words.word_bounds(self.data, self.text_ends)
        self.first = np.zeros(len(self.begins), bool)
        self.first[self.ends[:-1][np.diff(self.ends) > 0]] = True

    def runs(self) -> Iterator[slice]:
        """All words in turn, in runs of about RUN_BYTES bytes, one word at least."""
        at = 0
        while at < len(self.begins):
            upto = max(at + 1, int(np.searchsorted(self.stops, self.begins[at] + RUN_BYTES, "right")))
            yield slice(at, upto)
            at = upto

    def features(self, run: slice = slice(None)) -> Iterator[np.ndarray]:
        """Hashes of one feature of every word of a run at a time, 0 where a word lacks it.

        They are the word itself in lower case and without punctuation around it, its prefixes and
        suffixes, counted in bytes, and last its length.
        """
        begins, stops = self.begins[run], self.stops[run]
        first = int(begins[0]) if len(begins) else 0
        data, begins, stops = self.data[first:int(stops[-1]) if len(stops) else 0], begins - first, stops - first
        solid = ~_EDGE[data]
        places = np.append(np.flatnonzero(solid), len(data))
        rank = np.concatenate([[0], np.cumsum(solid)])
        low, high = rank[begins], rank[stops]
        starts = np.where(high > low, places[low], begins)
        ends = np.where(high > low, places[high - 1] + 1, begins)
        del solid, places, rank, low, high
        sizes, parts = ends - starts, words.Substrings(data, lower=True)
        yield parts.hashes(starts, ends)
        for kind, k in enumerate(PREFIXES + SUFFIXES, 1):
            out, has = np.zeros(len(starts), np.uint64), np.flatnonzero(sizes > k)
            a, b = (starts[has], starts[has] + k) if kind <= len(PREFIXES) else (ends[has] - k, ends[has])
            out[has] = words.mixed(parts.hashes(a, b) + np.uint64(kind))
            yield out
        yield words.mixed(np.minimum(sizes, 12).astype(np.uint64) + np.uint64(1))


def _buckets(features: np.ndarray) -> np.ndarray:
    """The place of each feature's weight; place 0 is for absent features and stays 0."""
    return (features >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def marginals(emission: np.ndarray, starts: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for each word of many texts laid end to end.

    emission: log-odds of each word alone. starts: True at each text's first word. chain: the 2 x 2
    transition weights. The recursion runs in LANES or more parallel stretches. Each begins early enough for
    its unknown start to be forgotten: the influence of a state shrinks with every word by a factor
    that follows from the transition weights.
    """
    n = len(emission)
    if not n:
        return emission
    odds = np.exp(np.clip(emission, -40, 40))
    (a, b), (c, d) = np.exp(chain)
    root = np.sqrt(max(a * d / (b * c), b * c / (a * d)))
    shrink = (root - 1) / (root + 1)
    warm = int(np.ceil(-32 / np.log(max(shrink, 1e-12)))) + 1
    lanes = max(LANES, n // LANES)
    width = -(-n // lanes)

    def swept(odds: np.ndarray, reset: np.ndarray, to_toxic: tuple, to_clean: tuple) -> np.ndarray:
        """For each word: odds of the message that reaches it from the words before, times nothing of its own."""
        at = np.arange(lanes) * width - warm
        carried, out = np.ones(lanes), np.empty(lanes * width)
        for step in range(warm + width):
            here = np.clip(at + step, 0, n - 1)
            carried = np.where(reset[here], 1.0, (to_toxic[0] + to_toxic[1] * carried) / (to_clean[0] + to_clean[1] * carried))
            if step >= warm:
                out[np.arange(lanes) * width + step - warm] = carried
            carried = carried * odds[here]
        return out[:n]

    before = swept(odds, starts, (b, d), (a, c))
    ends = np.append(starts[1:], True)
    after = swept(odds[::-1], ends[::-1], (c, d), (a, b))[::-1]
    total = before * odds * after
    return total / (1 + total)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    chain: np.ndarray
    scale: np.ndarray  # logistic weights: constant, log of expected toxic words, most toxic word

    def summary(self, p: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per text: 1, the log of 1 + expected toxic words, and the highest probability."""
        held = np.concatenate([[0.0], np.cumsum(np.where(p > 0.01, p, 0))])
        most = np.zeros(len(ends) - 1)
        some = np.diff(ends) > 0
        if some.any():
            most[some] = np.maximum.reduceat(p, ends[:-1][some])
        return np.column_stack([np.ones(len(most)), np.log1p(np.maximum(0, held[ends[1:]] - held[ends[:-1]])), most])

    def tag(self, own: TextWords) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each word to be toxic, and the score of each text."""
        emission = np.zeros(len(own.begins))
        for run in own.runs():
            for feature in own.features(run):
                emission[run] += self.weights[_buckets(feature)]
        p = marginals(emission, own.first, self.chain)
        return p, 1 / (1 + np.exp(-self.summary(p, own.ends) @ self.scale))


def _marked_words(features: np.ndarray, word: np.ndarray, owner: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Which distinct words have a feature that is found almost only in texts labelled toxic.

    features has a column for each distinct word; word and owner give the distinct word and the text of
    every word in turn.
    """
    # Near copies share words that mean nothing, so texts with the same least word triple count as one.
    whole = features[0][word]
    triples = words.mixed(words.mixed(whole[:-2] + words.mixed(whole[1:-1])) + whole[2:])
    inner = owner[:-2] == owner[2:]
    lead = np.full(len(label), 2**64 - 1, np.uint64)
    np.minimum.at(lead, owner[:-2][inner], triples[inner])
    _, one, group = np.unique(lead ^ words.mixed(label.astype(np.uint64)), return_index=True, return_inverse=True)
    bad_group = label[one]

    word_of, group_of = np.divmod(np.unique(word * len(one) + group[owner]), max(1, len(one)))
    counts = []
    for feature in features:
        has = np.flatnonzero(feature[word_of])
        # One entry per feature and group; a hash of both is faster to sort than rows of two.
        both = feature[word_of[has]] ^ words.mixed(group_of[has].astype(np.uint64) + np.uint64(1))
        once = has[np.unique(both, return_index=True)[1]]
        names, place = np.unique(feature[word_of[once]], return_inverse=True)
        counts.append((names, np.bincount(place), np.bincount(place, bad_group[group_of[once]])))
    share = np.clip(bad_group.mean() if len(one) else 0.5, 1e-3, 0.999)
    enough = np.log(MARK_CHANCE / max(1, sum(len(names) for names, _, _ in counts))) / np.log(share)
    return np.any([np.isin(feature, names[(bad >= enough) & (bad >= MARK_SHARE * seen)])
                   for feature, (names, seen, bad) in zip(features, counts)], axis=0)


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit the CRF and the document score to texts labelled 0 or 1.

    If no word sets the toxic texts apart, as without examples of both labels, every text scores near 0.
    """
    pairs = dict(zip(texts, toxic))  # copies would count their words many times
    label = np.array(list(pairs.values()), bool)
    batch = pa.record_batch({"text": pa.array(list(pairs), pa.large_string())})
    # Slices keep the working arrays small; an empty one gives the arrays their types.
    parts = [TextWords(part.column("text")) for part in (batch.slice(0, 0), *words.slices(batch, "text", words.SMALL_SLICE_BYTES))]
    sizes, first = np.concatenate([np.diff(own.ends) for own in parts]), np.concatenate([own.first for own in parts])
    hashes = [np.stack(list(own.features())) for own in parts]
    del parts
    _, one, word = np.unique(np.concatenate([h[0] for h in hashes]), return_index=True, return_inverse=True)
    features = np.stack([np.concatenate(kind)[one] for kind in zip(*hashes)])
    del hashes
    owner, ends = np.repeat(np.arange(len(label)), sizes), np.cumsum([0, *sizes])
    gold = _marked_words(features[:-1], word, owner, label)[word] & label[owner]
    if not gold.any():
        return ToxicityModel(np.full(1 << BUCKET_BITS, -10, np.float32), np.zeros((2, 2)), np.array([-10.0, 0, 0]))

    buckets = _buckets(features)
    weights, squares = np.zeros(1 << BUCKET_BITS), np.full(1 << BUCKET_BITS, 1e-8)
    switch = np.flatnonzero(~first)
    # Transitions are the log frequencies of the labelled chains, smoothed; emissions follow by gradient.
    moves = np.bincount(2 * gold[switch - 1] + gold[switch], minlength=4).reshape(2, 2) + np.array([[1.0, 0.5], [0.5, 0.5]])
    chain = np.log(moves / moves.sum(axis=1, keepdims=True))
    gain = 1.0 + 2.0 * gold
    for _ in range(STEPS):
        error = (gold - marginals(weights[buckets].sum(axis=0)[word], first, chain)) * gain
        of_word = np.bincount(word, error, len(one))
        slope = sum(np.bincount(b, of_word, len(weights)) for b in buckets) - 0.01 * weights
        slope[0] = 0
        squares += slope ** 2
        weights += slope / np.sqrt(squares)

    model = ToxicityModel(weights.astype(np.float32), chain, np.zeros(3))
    x, scale = model.summary(marginals(weights[buckets].sum(axis=0)[word], first, chain), ends), np.zeros(3)
    # Toxic texts weigh no more than clean ones in all, or texts without toxic words would score above one half.
    weight = np.where(label, min(1.0, (~label).sum() / label.sum()), 1.0)
    for _ in range(50):  # Newton's method for a logistic regression with a light penalty
        q = 1 / (1 + np.exp(-x @ scale))
        curve = (x * (weight * q * (1 - q))[:, None]).T @ x + 0.05 * np.eye(3)
        scale = scale + np.linalg.solve(curve, x.T @ (weight * (label - q)) - 0.05 * scale)
    model.scale = scale
    return model


def _learnt_part(text: Column) -> Column:
    """The text, or PIECES pieces spread evenly over it if it has more than LEARNT_CHARS characters."""
    size = LEARNT_CHARS // PIECES
    pieces = [F.substring(text, F.floor((F.length(text) - size) * (k / (PIECES - 1))).cast("int") + 1, F.lit(size)) for k in range(PIECES)]
    return F.when(F.length(text) > LEARNT_CHARS, F.concat_ws(" ", *pieces)).otherwise(text)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to documents (doc_id, text) and labels (doc_id, toxic 0 or 1), by a bounded sample of both classes.

    The sample takes the labelled texts with the lowest hashes, at most SAMPLE_DOCS of each class and
    SAMPLE_CHARS characters in all, of which toxic texts get half at most. Texts of more than LEARNT_CHARS
    characters are learnt from in pieces. Copies of a text count once, with the label that most of them
    have. Labels other than 0 and 1 are ignored.
    """
    wanted = labels.filter("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    text = F.coalesce("text", F.lit(""))
    both = stored(docs.select("doc_id", F.xxhash64(text).alias("h"), F.least(F.length(text), F.lit(LEARNT_CHARS)).alias("size"))
                  .join(wanted, "doc_id").groupBy("h").agg(
                      F.min("doc_id").alias("doc_id"), F.min("size").alias("size"), F.round(F.avg("toxic")).cast("int").alias("toxic")),
                  "labelled")
    some, left = F.lit(False), SAMPLE_CHARS
    for toxic, budget in ((1, SAMPLE_CHARS // 2), (0, SAMPLE_CHARS)):
        lowest = both.filter(F.col("toxic") == toxic).orderBy("h").limit(SAMPLE_DOCS).select("h", "size").collect()
        sizes = np.cumsum([0, *(r["size"] for r in lowest)])
        n = int(np.searchsorted(sizes, min(budget, left), "right")) - 1
        left -= int(sizes[n])
        if n:
            some |= (F.col("toxic") == toxic) & (F.col("h") <= lowest[n - 1]["h"])
    rows = docs.select("doc_id", text.alias("text")).join(F.broadcast(both.filter(some)), "doc_id").filter(F.xxhash64("text") == F.col("h"))
    found = sorted(rows.select(_learnt_part(F.col("text")).alias("text"), "toxic", "h").toArrow().to_pylist(), key=lambda r: (r["h"], r["toxic"]))
    return fit([r["text"] for r in found], [r["toxic"] for r in found])


def _spans(own: TextWords, p: np.ndarray) -> list[list[dict]]:
    """The runs of toxic words in each text, as start and end characters."""
    out: list[list[dict]] = [[] for _ in own.ends[1:]]
    toxic = np.flatnonzero(p >= 0.5)
    if len(toxic):
        text = np.searchsorted(own.ends, toxic, "right") - 1
        opens = np.concatenate([[True], (np.diff(toxic) > 1) | (np.diff(text) > 0)])
        starts, ends, text = own.begins[toxic[opens]], own.stops[toxic[np.append(opens[1:], True)]], text[opens]
        at = chars = 0
        for k, new, base, start, end in zip(text.tolist(), np.diff(text, prepend=-1).tolist(), own.text_ends[text].tolist(),
                                            starts.tolist(), ends.tolist()):
            if new:
                at, chars = base, 0
            places = []
            for upto in (start, end):
                # Characters are counted by their bytes but those that continue one.
                chars += int(np.count_nonzero((own.data[at:upto] & 0xC0) != 0x80))
                at = upto
                places.append(chars)
            out[k].append(dict(zip(("start", "end"), places)))
    return out


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from 0.5 on) and spans (start and end character of each toxic run).

    Null and empty texts have no spans and the score of a text without words. Repeated rows stay;
    columns other than doc_id and text are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", words.SMALL_SLICE_BYTES):
                own = TextWords(part.column("text"))
                p, scores = model.tag(own)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(_spans(own, p), span)],
                    ["doc_id", "score", "predicted", "spans"])

    return map_batches(docs, scored, f"doc_id {kind}, score double, predicted int, spans array<struct<start:int,end:int>>")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs without the rows whose text scores 0.5 or more; all columns and other rows are kept."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", words.SMALL_SLICE_BYTES):
                yield part.filter(pa.array(model.tag(TextWords(part.column("text")))[1] < 0.5))

    return map_batches(docs, clean, docs.schema)
