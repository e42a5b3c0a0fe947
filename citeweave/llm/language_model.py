"""N-gram language-model scores from a weighted backoff automaton.

The states of the automaton are the word sequences seen in training, up to a word
fewer than the model's order. An arc reads a word seen after its state and has that
word's smoothed log-probability; a failure arc drops the state's oldest word at the
cost of its backoff weight. A text is read once from left to right: its state is
carried from word to word, and the weights on the way add up to its score.

The automaton of a large corpus fits into no single task. Texts are therefore dealt
into units, and each unit builds the part that its own texts can reach. For this it
asks all others how often they hold its n-grams. The longest n-grams are asked for
last, and only if both their shorter parts occur elsewhere too: otherwise the unit
holds all their occurrences itself.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.words import mix, text_slices, word_hashes

#: Keys of the marks around a text; no word hashes to them but by chance.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)

REQUEST = "unit long, bucket int, keys binary, counts binary"
REPLY = "unit long, bucket int, counts binary, tokens long, words long"

#: The unit under which a bucket reports its training tokens and distinct words.
TOTALS = -1

#: States of the automaton that stand for no words and for the start of a text; others follow.
EMPTY, BEGIN = 0, 1

#: Texts are read in stretches of this many tokens, all of a unit's side by side.
STRETCH = 1024


@dataclass(frozen=True)
class NGramModel:
    """An ``order``-gram model with Dirichlet smoothing of strength ``prior``, above 0.

    ``p(w | s) = (c(s, w) + prior * p(w | s')) / (c(s) + prior)``, where ``s'`` is the state ``s``
    without its oldest word; of single words, ``p(w) = (c(w) + 1) / (N + V + 1)``, so that all
    unseen words share one count. The probabilities after any state sum to one.
    """

    order: int = 3
    prior: float = 200.0


class Grams:
    """The n-grams of a unit's texts.

    A text is its words and one end token. ``sizes`` has the tokens of each text, ``place`` each
    token's place in its text. For ``n`` from 0, ``keys[n]`` are the distinct sequences of
    ``n + 1`` tokens, a start mark included, ``last[n]`` a place where each of them ends,
    ``at[n]`` which of them ends at each token, and ``own[n]`` how often training texts hold it.
    Keys of single tokens are odd, others even.
    """

    def __init__(self, order: int, table: pa.Table) -> None:
        parts = [word_hashes(raw, at) for _, raw, at in text_slices(table.column("text").combine_chunks())]
        words, sizes = (np.concatenate(x) for x in zip(*parts))
        found = np.insert(words, np.cumsum(sizes), END)
        self.sizes = sizes + 1
        self.place = np.arange(len(found)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        trains = np.repeat(table.column("trains").to_numpy(), self.sizes)
        self.keys, self.last, self.at, self.own = [], [], [], []
        key = found | np.uint64(1)
        for n in range(order):
            if n:
                older = np.where(self.place >= n, np.roll(found, n), START)
                key = mix(key + mix(older + np.uint64(n))) & ~np.uint64(1)
            # nearer to the start of a text, the sequence would reach beyond the start mark
            whole = np.flatnonzero(self.place >= n - 1)
            whole = whole[np.argsort(key[whole])]
            new = np.diff(key[whole], prepend=key[whole[:1]]) != 0
            new[:1] = True
            at = np.zeros(len(found), np.int64)
            at[whole] = np.cumsum(new) - 1
            self.keys.append(key[whole[new]])
            self.last.append(whole[new])
            self.at.append(at)
            self.own.append(np.add.reduceat(trains[whole], np.flatnonzero(new), dtype=np.int64))

    def shorter(self) -> np.ndarray:
        """Keys of all n-grams but the longest; of single tokens if there are no others."""
        return np.concatenate(self.keys[: max(1, len(self.keys) - 1)])

    def spread(self, others: np.ndarray) -> np.ndarray:
        """Which of the longest n-grams other units may hold, by what they hold of the ``shorter`` ones."""
        n = len(self.keys) - 1
        elsewhere = others[len(others) - len(self.keys[n - 1]) :] > 0
        last = self.last[n]
        before = elsewhere[self.at[n - 1][last - 1]] | (self.place[last] == 0)
        return before & elsewhere[self.at[n - 1][last]]


class Automaton:
    """The states and arcs that the texts of a unit can reach.

    ``counts[n]`` are the training counts of ``grams.keys[n]``, ``texts`` the number of training
    texts, ``total`` and ``words`` their tokens and distinct tokens.
    """

    def __init__(self, model: NGramModel, grams: Grams, counts: list[np.ndarray], texts: int, total: int, words: int):
        self.order, self.grams, self.n_words = model.order, grams, len(grams.keys[0])
        prior = model.prior
        states = np.cumsum([BEGIN + 1, *map(len, grams.keys)])  # the state of the first n-gram of each length
        fail, cost = [np.array([EMPTY, EMPTY])], [np.log10([1.0, prior / (texts + prior)])]
        arcs, weights, targets = [], [], []
        for n, (last, count) in enumerate(zip(grams.last, counts)):
            longest = states[n] + np.arange(len(count))
            if n == 0:
                source, shorter = np.full(len(count), EMPTY), np.full(len(count), EMPTY)
                chance = (count + 1) / (total + words + 1)
                reads = np.full(len(count), True)  # also words never seen, which lead nowhere
            else:
                context, suffix = grams.at[n - 1][last - 1], grams.at[n - 1][last]
                begins = (grams.place[last] == 0) & (n == 1)
                source, shorter = np.where(begins, BEGIN, states[n - 1] + context), states[n - 1] + suffix
                seen = np.where(begins, texts, counts[n - 1][context])
                chance = (count + prior * chance[suffix]) / (seen + prior)
                reads = count > 0
            target = np.where(count > 0, longest, EMPTY) if n < model.order - 1 else shorter
            arcs.append((source * self.n_words + grams.at[0][last])[reads])
            weights.append(np.log10(chance[reads]))
            targets.append(target[reads])
            if n < model.order - 1:
                fail.append(shorter)
                cost.append(np.log10(prior / (count + prior)))
        self.fail, self.cost = np.concatenate(fail), np.concatenate(cost)
        by_source = np.argsort(np.concatenate(arcs))
        self.arcs, self.weights, self.targets = (np.concatenate(x)[by_source] for x in (arcs, weights, targets))

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word from each state: the next states and the weights of the arcs taken."""
        state, weight, left = state.copy(), np.zeros(len(state)), np.arange(len(state))
        while len(left):
            wanted = state[left] * self.n_words + word[left]
            arc = wanted.copy()  # the arcs of the empty state come first, one for each word
            deeper = np.flatnonzero(state[left] != EMPTY)
            arc[deeper] = np.minimum(np.searchsorted(self.arcs, wanted[deeper]), len(self.arcs) - 1)
            hit = self.arcs[arc] == wanted
            weight[left[hit]] += self.weights[arc[hit]]
            state[left[hit]] = self.targets[arc[hit]]
            left = left[~hit]
            weight[left] += self.cost[state[left]]
            state[left] = self.fail[state[left]]
        return state, weight

    def read(self) -> np.ndarray:
        """The log-probability (base 10) of every token of the unit's texts.

        A state depends on the last ``order - 1`` words alone. Long texts are therefore cut into
        stretches, and each but the first reads that many words before it to reach its state.
        """
        place, word = self.grams.place, self.grams.at[0]
        begin = np.flatnonzero(place % STRETCH == 0)
        end = np.append(begin[1:], len(place))
        by_length = np.argsort(begin - end)  # the longest first, so that those still open stay together
        begin, end = begin[by_length], end[by_length]
        length = end - begin
        state = np.full(len(begin), BEGIN if self.order > 1 else EMPTY)
        inner = np.flatnonzero(place[begin] > 0)
        state[inner] = EMPTY
        for back in range(self.order - 1, 0, -1):
            state[inner], _ = self.step(state[inner], word[begin[inner] - back])
        found = np.empty(len(place))
        for t in range(int(length.max(initial=0))):
            still = np.searchsorted(-length, -t)  # stretches longer than t
            state[:still], found[begin[:still] + t] = self.step(state[:still], word[begin[:still] + t])
        return found


def _pack(values: np.ndarray) -> bytes:
    """Integers of eight bytes, compressed with all their first bytes together, then all second ones."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), 8).T.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view(kind).ravel()


def _request(table: pa.Table, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """Distinct keys and their counts in this unit, a row for each bucket that has any."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    # equal ranges of keys, so that sorted keys are in the order of their buckets
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    used, cuts = np.unique(bucket, return_index=True)
    spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)]))
    return pa.table({
        "unit": pa.array([table["unit"][0].as_py()] * len(used), pa.int64()),
        "bucket": pa.array(used, pa.int32()),
        "keys": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
        "counts": pa.array([_pack(counts[a:b]) for a, b in spans], pa.binary()),
    })


def _answer(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    """What other units hold of the keys that a unit asked for."""
    others = np.zeros(len(keys), np.int64)
    packed = replies.sort_by("bucket").column("counts").to_pylist()
    others[np.argsort(keys)] = np.concatenate([_unpack(p, np.int64) for p in packed] or [others])
    return others


def _ask_shorter(model: NGramModel, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def ask(table: pa.Table) -> pa.Table:
        grams = Grams(max(1, model.order - 1), table)
        return _request(table, np.concatenate(grams.keys), np.concatenate(grams.own), buckets)

    return ask


def _ask_longest(model: NGramModel, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ask(table: pa.Table, replies: pa.Table) -> pa.Table:
        grams = Grams(model.order, table)
        spread = grams.spread(_answer(grams.shorter(), replies))
        return _request(table, grams.keys[-1][spread], grams.own[-1][spread], buckets)

    return ask


def _count(table: pa.Table) -> pa.Table:
    """Add up a bucket's counts and tell each unit what the others hold, in the order of its keys."""
    asked = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    given = np.concatenate([_unpack(c, np.int64) for c in table.column("counts").to_pylist()])
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    sums = np.bincount(at, weights=given).astype(np.int64)
    others = np.split(sums[at] - given, np.cumsum([len(a) for a in asked])[:-1])
    single = sums[keys & np.uint64(1) == 1]
    bucket, none = table["bucket"][0].as_py(), [None] * len(asked)
    return pa.table({
        "unit": pa.array([*table.column("unit").to_pylist(), TOTALS], pa.int64()),
        "bucket": pa.array([bucket] * (len(asked) + 1), pa.int32()),
        "counts": pa.array([*map(_pack, others), None], pa.binary()),
        "tokens": pa.array([*none, int(single.sum())], pa.int64()),
        "words": pa.array([*none, int(np.count_nonzero(single))], pa.int64()),
    })


def _score(model: NGramModel) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the automaton of a unit and read its texts."""

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        kinds = replies.column("kind").to_numpy()
        totals = replies.filter(pa.array(kinds == "totals"))
        total, words = totals["tokens"][0].as_py(), totals["words"][0].as_py()
        columns = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0)]
        if len(table):
            grams = Grams(model.order, table)
            others = _answer(grams.shorter(), replies.filter(pa.array(kinds == "shorter")))
            counts = [own.copy() for own in grams.own]
            for count, more in zip(counts, np.split(others, np.cumsum([len(k) for k in grams.keys])[:-1])):
                count[: len(more)] += more
            if model.order > 1:
                spread = grams.spread(others)
                counts[-1][spread] += _answer(grams.keys[-1][spread], replies.filter(pa.array(kinds == "longest")))
            trained = int(counts[0][np.searchsorted(grams.keys[0], END | np.uint64(1))])
            known = counts[0][grams.at[0]]
            found = Automaton(model, grams, counts, trained, total, words).read()
            starts = np.cumsum(grams.sizes) - grams.sizes
            base = np.log10((known + 1) / (total + words + 1))
            columns = [grams.sizes, *(np.add.reduceat(x, starts) for x in ((known > 0).astype(np.int64), base, found))]
        n_tokens, n_known, base_score, scores = columns
        return pa.table({
            "id": table.column("id"), "n_tokens": n_tokens, "n_known": n_known,
            "train_tokens": pa.array([total] * len(n_tokens), pa.int64()), "base_score": base_score, "score": scores,
        })

    return score


def score_texts(
    docs: DataFrame,
    trains: Column,
    model: NGramModel = NGramModel(),
    id_col: str = "doc_id",
    text_col: str = "text",
    unit_bytes: int = 8 << 20,
) -> DataFrame:
    """Score every whole text by a model of the texts for which ``trains`` holds.

    Returns the id, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (single words with one count added) and ``score``, both sums of base-10
    log-probabilities. Words are compared with A-Z lower-cased, and an end token follows the
    last. A null text counts as empty. Repeated rows count and return repeatedly.
    """
    size = docs.agg(F.sum(F.octet_length(text_col)), F.count("*")).first()
    units = int((size[0] or 0) // unit_bytes) + 1
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
        # the text counts too, so that repeated ids do not meet in one unit
        F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.length(text_col)), F.lit(units)).alias("unit"),
    )
    by_unit = texts.groupBy("unit")
    count = lambda requests: requests.groupBy("bucket").applyInArrow(_count, REPLY)
    kind = lambda replies, name: replies.where(F.col("unit") != TOTALS).withColumn("kind", F.lit(name))
    counted = count(by_unit.applyInArrow(_ask_shorter(model, units), REQUEST))
    shorter = kind(counted, "shorter")
    totals = counted.where(F.col("unit") == TOTALS).agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words"))
    replies = shorter.unionByName(
        totals.select(
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(units - 1).cast("long"))).alias("unit"), "tokens", "words",
            F.lit("totals").alias("kind"),
        ),
        allowMissingColumns=True,
    )
    if model.order > 1:
        asked = by_unit.cogroup(shorter.groupBy("unit")).applyInArrow(_ask_longest(model, units), REQUEST)
        replies = replies.unionByName(kind(count(asked), "longest"))
    result = (
        f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return (
        by_unit.cogroup(replies.groupBy("unit")).applyInArrow(_score(model), result)
        .withColumnRenamed("id", id_col)
    )
