"""Scoring texts with a class-based bigram language model.

Every word is put into one of ``CLASSES`` classes by exchange clustering: a word
moves to the class that raises the likelihood of the corpus' word pairs most.
The probability of a word is that of its class after the class before it, times
that of the word within its class. Both come from counts over all training
texts, smoothed by half an occurrence.

1. All words are counted. Those that make up at least ``FREQUENT_SHARE`` of all
   tokens, of which there can be no more than its inverse, get a number each,
   and all texts are stored as numbers once.
2. The classes start from the ``START_WORDS`` most frequent words, exchanged one
   at a time until none moves.
3. In each of ``ROUNDS`` rounds Spark counts, for every frequent word, the classes
   before and after it, and all of them move at once.
4. Each rarer word then moves by the classes around its own occurrences. These
   words stay in a table, to which rare tokens are joined for scoring.

Words that occur once show how often new words come: half of each counts for the
class of words that training has not seen. That class is taken to have as many
words, equally likely, as occur once. The end of a text is a class of its own.
So the probabilities of all texts add up to one. Of two rare words in a row, the second counts for all classes, as rare
words are spread over them.

Words are what white space borders, with A-Z in lower case. Null texts count as
empty and have only the end token. Repeated rows are counted and scored each.
Without any training text all counts are 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.tables import count_in_tasks, count_keys, map_batches, read_table, stored

CLASSES = 50
# The classes after those of known words: unseen words, the end of a text, and words whose class is still open.
UNSEEN, LIMIT, OPEN = CLASSES, CLASSES + 1, CLASSES + 2
STATES = CLASSES + 3
START_WORDS = 1_000
START_ROUNDS = 10
ROUNDS = 3
FREQUENT_SHARE = 1e-6
SMOOTHING = 0.5
# The end of a text among words, which are never empty.
END = b""
# Words whose counts travel together.
PART = 32


def split_words(text: str | None) -> list[bytes]:
    # On bytes, lower() and split() know only A-Z and ASCII white space.
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): occurrences of each word in ``text``, and of the end."""

    def update(counts: Counter, rows: pa.RecordBatch) -> None:
        texts = rows.column("text").to_pylist()
        counts.update(chain.from_iterable(map(split_words, texts)))
        counts[END] += len(texts)

    return count_keys(docs.select("text"), update, "word binary")


def number_texts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(tokens): runs of texts as word numbers, with the end before, between and after them.

    Words without a number have the first one that is free, the end the next.
    """
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def batch(rows: pa.RecordBatch) -> dict:
        number, other, end = sent.value.get, len(sent.value), [len(sent.value) + 1]
        texts = (chain(map(number, split_words(text), repeat(other)), end) for text in rows.column("text").to_pylist())
        return {"tokens": [np.fromiter(chain(end, chain.from_iterable(texts)), np.int32).tobytes()]}

    return map_batches(docs.select("text"), batch, "tokens binary")


def count_pairs(numbered: DataFrame, label: np.ndarray) -> np.ndarray:
    """How often a token with one label follows one with another; ``label`` has that of each number."""
    size = int(label.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for row in chain.from_iterable(rows.column("tokens").to_pylist() for rows in batches):
            labels = label[np.frombuffer(row, np.int32)]
            counts += np.bincount(labels[:-1] * size + labels[1:], minlength=size * size)
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts[pairs])], ["pair", "n"])

    found = numbered.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return counts.reshape(size, size)


def times_log(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each word of ``pairs``; its last two rows keep classes of their own, the last two."""
    words = len(pairs) - 2
    total = classes + 2
    own = np.append(np.arange(words) % classes, [classes, classes + 1])
    member = np.eye(total)[own]
    after, before = pairs @ member, pairs.T @ member
    between = member.T @ after
    for _ in range(START_ROUNDS):
        moved = 0
        for word in range(words):
            old, itself = own[word], pairs[word, word]
            follows, leads = after[word].copy(), before[word].copy()
            follows[old] -= itself
            leads[old] -= itself
            between[old] -= follows
            between[:, old] -= leads
            between[old, old] -= itself
            rows, columns = between[:classes], between[:, :classes].T
            gain = (times_log(rows + follows) - times_log(rows)).sum(axis=1)
            gain += (times_log(columns + leads) - times_log(columns)).sum(axis=1)
            # The pair of a class with itself is in both sums; count it once, with all that joins it.
            inner = between.diagonal()[:classes]
            gain += times_log(inner + follows[:classes] + leads[:classes] + itself) + times_log(inner)
            gain -= times_log(inner + follows[:classes]) + times_log(inner + leads[:classes])
            for sums, added in ((rows.sum(axis=1), follows), (columns.sum(axis=1), leads)):
                gain -= times_log(sums + added.sum() + itself) - times_log(sums)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new] += follows
            between[:, new] += leads
            between[new, new] += itself
            if new != old:
                moved += 1
                own[word] = new
                after[:, old] -= pairs[:, word]
                after[:, new] += pairs[:, word]
                before[:, old] -= pairs[word]
                before[:, new] += pairs[word]
        if not moved:
            break
    return own


def attraction(between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a token of each state (rows), after a word and before it, adds to the likelihood of each class for the word."""
    smoothed = between + SMOOTHING
    after = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
    before = np.log(smoothed / smoothed.sum(axis=0, keepdims=True))
    return after[:, :CLASSES], before[:, :CLASSES]


def move_words(numbered: DataFrame, own: np.ndarray) -> np.ndarray:
    """The classes of all numbered words after one round in which each moves to the best; ``own`` has those before it."""
    after, before = attraction(count_pairs(numbered, own))
    words = len(own) - 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = np.zeros(len(own) * 2 * STATES, np.int32)
        for row in chain.from_iterable(rows.column("tokens").to_pylist() for rows in batches):
            tokens = np.frombuffer(row, np.int32).astype(np.int64)
            np.add.at(around, tokens[:-1] * 2 * STATES + own[tokens[1:]], 1)
            np.add.at(around, tokens[1:] * 2 * STATES + STATES + own[tokens[:-1]], 1)
        for start in range(0, words, PART):
            held = around[start * 2 * STATES : min(words, start + PART) * 2 * STATES]
            yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([held.tobytes()])], ["first", "around"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for first, part in zip(rows.column("first").to_pylist(), rows.column("around").to_pylist()):
                sums[first] = sums.get(first, 0) + np.frombuffer(part, np.int32).astype(np.int64)
        for first, total in sums.items():
            total = total.reshape(-1, 2, STATES)
            best = (total[:, 0] @ after + total[:, 1] @ before).argmax(axis=1)
            numbers = np.arange(first, first + len(best))
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(best)], ["word", "class"])

    counted = numbered.mapInArrow(count, "first long, around binary").repartition("first")
    found = counted.mapInArrow(choose, "word long, class long").toArrow()
    moved = own.copy()
    moved[found.column("word").to_numpy()] = found.column("class").to_numpy()
    return moved


def place_rare_words(docs: DataFrame, numbers: dict[bytes, int], own: np.ndarray, between: np.ndarray) -> DataFrame:
    """(word, n, class, sides, times) of each word without a number.

    ``sides`` has the states before and after its occurrences, a byte each, and ``times`` how often they come together.
    """
    sent = docs.sparkSession.sparkContext.broadcast((numbers, own.astype(np.uint8)))
    after, before = attraction(between)

    def update(counts: Counter, rows: pa.RecordBatch) -> None:
        numbers, own = sent.value
        end = own[-1:]
        for text in rows.column("text").to_pylist():
            words = split_words(text)
            path = np.fromiter(map(numbers.get, words, repeat(len(numbers))), np.int64, len(words))
            states = np.concatenate([end, own[path], end])
            rare = np.flatnonzero(path == len(numbers))
            sides = np.stack([states[rare], states[rare + 2]], axis=1).tobytes()
            counts.update([words[place] + sides[2 * i : 2 * i + 2] for i, place in enumerate(rare.tolist())])

    token = count_in_tasks(docs.select("text"), update, "token binary")
    sides = token.selectExpr("substring(token, 1, length(token) - 2) AS word", "substring(token, -2) AS sides", "n")
    # Dealt out by word, both sums need no further shuffle.
    summed = sides.repartition("word").groupBy("word", "sides").agg(F.sum("n").alias("n"))
    grouped = summed.groupBy("word").agg(
        F.sum("n").alias("n"), F.collect_list("sides").alias("sides"), F.collect_list("n").alias("times")
    )

    def batch(rows: pa.RecordBatch) -> dict:
        sides, times = states_around(rows)
        gains = times[:, None] * (before[sides[:, 0]] + after[sides[:, 1]])
        lengths = rows.column("times").value_lengths().to_numpy()
        best = np.add.reduceat(gains, np.cumsum(lengths) - lengths).argmax(axis=1)
        return dict(zip(rows.schema.names, rows.columns)) | {"class": best}

    return map_batches(grouped, batch, "word binary, n long, class int, sides array<binary>, times array<long>")


def states_around(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of states around all words of ``rows``, and how often each."""
    sides = np.frombuffer(b"".join(rows.column("sides").flatten().to_pylist()), np.uint8).reshape(-1, 2)
    return sides, rows.column("times").flatten().to_numpy()


def rare_pairs(rare: DataFrame) -> np.ndarray:
    """Pairs of states that words of the table ``rare`` take part in; those that occur once count by half for unseen words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((STATES, STATES))
        for rows in batches:
            lengths = rows.column("times").value_lengths().to_numpy()
            own, n = (np.repeat(rows.column(name).to_numpy(), lengths) for name in ("class", "n"))
            sides, times = states_around(rows)
            unseen = np.where(n == 1, 0.5, 0)
            for state, share in ((own, times - unseen), (np.full(len(own), UNSEEN), unseen)):
                np.add.at(counts, (sides[:, 0], state), share)
                np.add.at(counts, (state, sides[:, 1]), share)
        yield pa.RecordBatch.from_arrays([pa.array(range(STATES * STATES)), pa.array(counts.ravel())], ["pair", "n"])

    found = rare.mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(STATES * STATES)
    counts[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return counts.reshape(STATES, STATES)


@dataclass
class ClassModel:
    """What scoring needs of a model; logarithms are to base 10."""

    tokens: int
    ends: int
    base_total: float
    # (word, n, class) of the rarer words.
    rare: DataFrame
    # Of the others, with the counts and classes by number.
    numbers: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    # By class.
    sizes: np.ndarray
    transitions: np.ndarray


def learn(docs: DataFrame) -> ClassModel:
    """Count words and pairs in all of ``docs``, and cluster all words."""
    counted = stored(count_words(docs))
    end = F.col("word") == F.lit(END)
    tokens, distinct, ends = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("n"), F.lit(1), F.when(end, F.col("n"))))).first()
    # Words that occur once are all treated alike, in a small corpus too.
    frequent = counted.where(~end & (F.col("n") >= max(2, FREQUENT_SHARE * tokens))).toArrow()
    ranked = sorted(zip(frequent.column("word").to_pylist(), frequent.column("n").to_pylist()), key=lambda p: (-p[1], p[0]))
    numbers = {word: i for i, (word, _) in enumerate(ranked)}
    numbered = stored(number_texts(docs, numbers))

    start = min(START_WORDS, len(ranked))
    label = np.append(np.minimum(np.arange(len(ranked) + 1), start), start + 1)
    own = np.append(np.full(len(ranked) + 1, OPEN), LIMIT)
    own[:start] = exchange_classes(count_pairs(numbered, label))[:start]
    for _ in range(ROUNDS):
        own = move_words(numbered, own)
    between = count_pairs(numbered, own)
    rare = stored(place_rare_words(docs, numbers, own, between))

    # Pairs with a rare word are known by its table.
    between[OPEN], between[:, OPEN] = 0, 0
    between += rare_pairs(rare)
    # Where both are rare, only how often each class comes first or second is known.
    second = between[OPEN, :OPEN] / max(1, between[OPEN].sum())
    between = between[:OPEN, :OPEN] + np.outer(between[:OPEN, OPEN], second)

    counts = np.array([n for _, n in ranked], np.float64)
    share = F.when(F.col("n") == 1, 0.5).otherwise(F.col("n"))
    sizes = np.bincount(own[:-2], counts, OPEN)
    for row in rare.groupBy("class").agg(F.sum(share).alias("n"), F.count_if(F.col("n") == 1).alias("once")).collect():
        sizes[row["class"]] += row.n
        sizes[UNSEEN] += row.once
    # A class without words, as a small vocabulary leaves some, gets no share of the smoothing.
    smoothing = SMOOTHING * np.append(sizes[:CLASSES] > 0, [True, True])
    steps = (between + smoothing) / (between.sum(axis=1, keepdims=True) + smoothing.sum())
    return ClassModel(
        tokens,
        ends,
        float(np.log10(tokens + SMOOTHING * (distinct + 1))),
        rare.select("word", "n", "class"),
        numbers,
        counts,
        own[:-2],
        np.log10(np.maximum(sizes, 1e-300), where=sizes > 0, out=np.zeros(OPEN)),
        np.log10(np.maximum(steps, np.finfo(float).tiny)),
    )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of each row of ``docs``.

    ``base_score`` is the log10 probability by word counts alone, ``score`` that of the model.
    """
    # The last entries are for words without a number, whose own parts are added later.
    base, emission = (np.append(np.log10(model.counts + more), 0) for more in (SMOOTHING, 0))
    classes = np.append(model.classes, OPEN).astype(np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast((model.numbers, base, emission, classes))
    end_base, end_known = float(np.log10(model.ends + SMOOTHING)), int(model.ends > 0)
    base_total, sizes, transitions = model.base_total, model.sizes, model.transitions

    def read(rows: pa.RecordBatch) -> dict:
        numbers, base, emission, classes = sent.value
        texts, rare_rows, rare_words, places = [], [], [], []
        for row, text in zip(rows.column("row").to_pylist(), rows.column("text").to_pylist()):
            words = split_words(text)
            number = np.fromiter(map(numbers.get, words, repeat(len(numbers))), np.int64, len(words))
            rare = np.flatnonzero(number == len(numbers)).tolist()
            known = len(words) - len(rare) + end_known
            own_base = base[number].sum() + end_base - (len(words) + 1) * base_total
            texts.append((classes[number].tobytes(), known, own_base, emission[number].sum()))
            rare_rows += repeat(row, len(rare))
            rare_words += [words[i] for i in rare]
            places += rare
        # A row for each text, under a word that none can have, and one for each token of a rare word.
        marks = [b" %d" % row for row in rows.column("row").to_pylist()]
        nothing = [None] * len(rare_words)
        path, known, own_base, own_emission = zip(*texts)
        return {
            "row": pa.concat_arrays([rows.column("row"), pa.array(rare_rows, pa.int64())]),
            "doc_id": pa.concat_arrays([rows.column("doc_id"), pa.array(nothing, pa.int64())]),
            "word": [*marks, *rare_words],
            "place": [*repeat(None, len(marks)), *places],
            "path": [*path, *nothing],
            "n_known": [*known, *nothing],
            "base_score": [*own_base, *nothing],
            "emission": [*own_emission, *nothing],
        }

    def follow(rows: pa.RecordBatch) -> dict:
        """Puts the classes of rare words into each text's path and adds up its steps."""
        scores, lengths = [], []
        for path, states, emission in zip(*(rows.column(name).to_pylist() for name in ("path", "states", "emission"))):
            held = np.frombuffer(path, np.uint8).astype(np.int64)
            states = np.array(states, np.int64)
            held[states >> 8] = states & 255
            steps = transitions[np.append(LIMIT, held), np.append(held, LIMIT)]
            scores.append(emission - sizes[held].sum() + steps.sum())
            lengths.append(len(held) + 1)
        kept = {name: rows.column(name) for name in ("doc_id", "n_known", "base_score")}
        return kept | {"n_tokens": lengths, "score": scores}

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    schema = "row long, doc_id long, word binary, place long, path binary, n_known long, base_score double, emission double"
    found = map_batches(numbered, read, schema).join(model.rare, "word", "left")
    n = F.coalesce("n", F.lit(0))
    weight = F.when(n > 1, n).when(n == 1, 0.5).otherwise(1.0)
    paths = found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("path").alias("path"),
        F.sum(F.coalesce("n_known", (n > 0).cast("long"))).alias("n_known"),
        F.sum(F.coalesce("base_score", F.log10(n + SMOOTHING))).alias("base_score"),
        F.sum(F.coalesce("emission", F.log10(weight))).alias("emission"),
        F.collect_list(F.col("place") * 256 + F.coalesce("class", F.lit(UNSEEN))).alias("states"),
    )
    return map_batches(paths, follow, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, by a model learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    model = learn(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
