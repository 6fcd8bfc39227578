"""A word language model of a whole corpus, and the texts' probabilities under it.

The model is an interpolated modified Kneser-Ney model of runs of words, up to ``ORDER`` words long.
Spark counts words and pairs and merges them into sorted hash arrays in the shared folder, one file
for each range of hashes.  A longer run is the run without its first word together with the run
without its last word, so it is found by the numbers of these two, and its file is that of the
former.  Workers map these files into memory and search them, so neither the driver nor a worker
ever holds the model.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.language_id import is_held_out
from marketpulse.llm.storage import local_path, run_folder
from marketpulse.session import short_batches
from marketpulse.sources.tables import read_table

#: Words of the longest runs; all but the last of them are the context of the last.
ORDER = 3
#: Ends each text, and stands before its first word.  No word contains it.
END = "\n"
#: Bytes of text whose words are handled at once; a longer text is handled by itself.
TEXT_AT_ONCE = 4 << 20
#: Counts that a task gathers before it passes them on.
COUNTS_AT_ONCE = 3_000_000
#: Tokens, and documents, for each file of pairs and of words.
TOKENS_PER_FILE = 4_000_000
DOCUMENTS_PER_FILE = 20_000
#: An odd factor spreads pairs of word numbers over all hashes; its inverse brings them back.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Counts of the longest runs from here on are stored apart.
OFTEN = 255
#: Files that one kind of run keeps mapped at a time; each takes a file descriptor.
MAPPED_FILES = 200
#: In the key of a longer run, bits for the number of its context; those above are for its place in the file.
CONTEXT_BITS = 40


def tokens(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """The tokens of texts: lower-cased (A-Z) words between ASCII white space, then one end for each text.

    Yields which texts, the hashes of the different words, each token's place among these, and where each text starts.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + TEXT_AT_ONCE, side="right")))
        some = pc.ascii_lower(pc.fill_null(texts.slice(at, stop - at), ""))
        split = pc.ascii_split_whitespace(some)
        words, owners = split.flatten(), pc.list_parent_indices(split).to_numpy()
        full = pc.greater(pc.binary_length(words), 0)
        coded, owners = words.filter(full).dictionary_encode(), owners[full.to_numpy(zero_copy_only=False)]
        known = [*coded.dictionary.to_pylist(), END]
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in known), np.uint64, len(known))
        lengths = np.bincount(owners, minlength=stop - at) + 1
        places = np.full(lengths.sum(), len(known) - 1)
        places[np.arange(len(owners)) + owners] = coded.indices.to_numpy()
        yield slice(at, stop), hashes, places, np.cumsum(lengths) - lengths
        at = stop


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys without repeats, and the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, first = keys[order], np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return keys[first], np.add.reduceat(counts[order], np.flatnonzero(first))


def packed(*columns: np.ndarray) -> bytes:
    """Columns of one length, the first of them sorted, in few bytes."""
    parts = [np.diff(columns[0].astype(np.uint64), prepend=np.uint64(0)), *(c.astype(np.uint64) for c in columns[1:])]
    return pa.compress(b"".join(p.view(np.uint8).reshape(-1, 8).T.tobytes() for p in parts), "zstd", asbytes=True)


def unpacked(data: bytes, length: int, n_columns: int) -> list[np.ndarray]:
    raw = np.frombuffer(pa.decompress(data, 8 * length * n_columns, "zstd", asbytes=True), np.uint8).reshape(n_columns, 8, length)
    columns = [np.ascontiguousarray(c.T).view(np.uint64).ravel() for c in raw]
    return [np.cumsum(columns[0], dtype=np.uint64), *columns[1:]]


def runs(counted: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], n_parts: int) -> Iterator[pa.RecordBatch]:
    """Merges counts within a task and deals them out; ``counted`` has the part of each key, the key and its count."""
    gathering = []

    def deal():
        parts, keys, counts = map(np.concatenate, zip(*gathering))
        order = np.argsort(parts, kind="stable")
        cuts, rows = np.searchsorted(parts[order], np.arange(n_parts + 1)), []
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                some_keys, sums = merged(keys[order[a:b]], counts[order[a:b]])
                rows.append((i, len(some_keys), packed(some_keys, sums)))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], ["part", "n", "run"])

    for some in counted:
        gathering.append(some)
        if sum(len(keys) for _, keys, _ in gathering) >= COUNTS_AT_ONCE:
            yield deal()
            gathering = []
    if sum(len(keys) for _, keys, _ in gathering):
        yield deal()


def gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All runs of one part, merged."""
    found = [unpacked(run, n, 2) for n, run in zip(table["n"].to_pylist(), table["run"].to_pylist())]
    return merged(*(np.concatenate(c) for c in zip(*found)))


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Complete or not at all, also if two attempts at a task write the same file."""
    os.makedirs(folder, exist_ok=True)
    temporary = f"{folder}/.{name}.{os.getpid()}.{np.random.default_rng().integers(1 << 62):x}"
    with open(temporary, "wb") as out:
        np.save(out, array)
    os.replace(temporary, f"{folder}/{name}.npy")


def smallest(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as the highest of them needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class Files:
    """Runs of ``order`` words in files, mapped into memory.  A run's number is its place in all files."""

    def __init__(self, folder: str, order: int, bits: int, offsets: np.ndarray):
        self.folder, self.order, self.bits, self.offsets, self.mapped = folder, order, bits, offsets, {}

    def load(self, name: str, i: int) -> np.ndarray:
        array = self.mapped.pop((name, i), None)
        if array is None:
            if len(self.mapped) >= MAPPED_FILES:
                del self.mapped[next(iter(self.mapped))]  # the least recently used one
            array = np.load(f"{self.folder}/{name}-{i}.npy", mmap_mode="r")
        self.mapped[name, i] = array
        return array

    def find(self, wanted: np.ndarray, *columns: str) -> list[np.ndarray]:
        """Numbers of the sorted hashes ``wanted`` of words or pairs (-1 if missing), and their values in ``columns`` (0 if missing)."""
        out = [np.full(len(wanted), -1, np.int64), *(np.zeros(len(wanted), np.int64) for _ in columns)]
        cuts = np.searchsorted(wanted >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b and self.offsets[i] < self.offsets[i + 1]:
                keys = self.load(f"keys{self.order}", i)
                at = np.minimum(np.searchsorted(keys, wanted[a:b]), len(keys) - 1)
                hit = np.flatnonzero(keys[at] == wanted[a:b])
                out[0][a + hit] = self.offsets[i] + at[hit]
                for column, name in zip(out[1:], columns):
                    column[a + hit] = self.load(name, i)[at[hit]]
        return out

    def by_file(self, numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Files that hold any of ``numbers``, which of these, and their places in the file.

        The number after the last belongs to the last file; it stands for the context before a text.
        """
        order, ends = np.argsort(numbers), self.offsets.copy()
        ends[-1] += 1
        cuts = np.searchsorted(numbers[order], ends)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                yield i, order[a:b], numbers[order[a:b]] - self.offsets[i]

    def counts(self, numbers: np.ndarray, longest: bool) -> np.ndarray:
        """How often the longest runs occur, and after how many different words shorter ones do; 0 for -1."""
        out = np.zeros(len(numbers), np.int64)
        for i, which, at in self.by_file(numbers):
            if longest:
                found = self.load(f"counts{self.order}", i)[at].astype(np.int64)
                high = np.flatnonzero(found == OFTEN)
                if len(high):
                    places, counts = self.load(f"often{self.order}", i)
                    found[high] = counts[np.searchsorted(places, at[high].astype(np.uint64))]
                out[which] = found
            else:
                starts = self.load(f"starts{self.order + 1}", i)
                out[which] = starts[at + 1].astype(np.int64) - starts[at]
        return out

    def contexts(self, numbers: np.ndarray) -> np.ndarray:
        """Of runs as contexts: the sum of the counts after them, and how many of these are 1, 2, and more; 0 for -1."""
        out = np.zeros((4, len(numbers)), np.int64)
        for i, which, at in self.by_file(numbers):
            out[:, which] = self.load(f"kinds{self.order}", i)[self.load(f"kind{self.order}", i)[at]].T
        return out

    def longer(self, shorter: Files, suffix: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Numbers of the runs with these numbers of their suffixes and contexts among ``shorter`` runs; -1 if missing."""
        out = np.full(len(suffix), -1, np.int64)
        both = np.flatnonzero((suffix >= 0) & (context >= 0))
        for i, which, at in shorter.by_file(suffix[both]):
            starts, contexts, wanted = self.load(f"starts{self.order}", i), self.load(f"contexts{self.order}", i), context[both[which]]
            low, high = starts[at].astype(np.int64), starts[at + 1].astype(np.int64)
            end, last = high, len(contexts) - 1
            while (open_ := low < high).any():
                middle = (low + high) // 2
                less = contexts[np.minimum(middle, last)] < wanted
                low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
            hit = np.flatnonzero((low < end) & (contexts[np.minimum(low, last)] == wanted))
            out[both[which[hit]]] = self.offsets[i] + low[hit]
        return out


class WordModel(NamedTuple):
    """Where the arrays lie, and the few numbers that belong to all words."""

    folder: str
    word_bits: int
    word_offsets: np.ndarray
    run_bits: int
    #: For runs of two words, three words and so on: where each file's numbers start.
    run_offsets: list[np.ndarray]
    tokens: int
    #: What is taken from the counts of words, of pairs and so on.
    discounts: list[np.ndarray]
    #: Share of the probability of single words that all words, known or not, share evenly.
    even_share: float

    @property
    def words(self) -> int:
        return int(self.word_offsets[-1])

    def files(self) -> list[Files]:
        """Of words, of pairs and so on."""
        return [Files(self.folder, 1, self.word_bits, self.word_offsets),
                *(Files(self.folder, n, self.run_bits, offsets) for n, offsets in enumerate(self.run_offsets, 2))]


def discounts(once_to_four: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2, and 3 or more, by how many counts are 1, 2, 3 and 4."""
    n = np.maximum(once_to_four.astype(float), 0)
    y = n[0] / max(1.0, n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
    return np.array([0.0, *(np.clip(d, 0.05 * k, 0.95 * k) for k, d in zip((1, 2, 3), found))])


def _bits(n: float) -> int:
    return max(1, int(np.ceil(np.log2(max(1.0, n)))))


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64)


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _pairs(before, word) * np.uint64(FACTOR)


def _before(numbers: np.ndarray, starts: np.ndarray, first: int) -> np.ndarray:
    """The number before each, and ``first`` where a text starts."""
    out = np.empty_like(numbers)
    out[1:] = numbers[:-1]
    out[starts] = first
    return out


def _run_numbers(files: list[Files], numbers: np.ndarray, starts: np.ndarray, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For pairs, runs of three words and so on that end at each token: the numbers of their contexts, and their own."""
    for shorter, here in zip(files, files[1:]):
        context = _before(numbers, starts, end if here.order == 2 else shorter.offsets[-1])
        if here.order == 2:
            both, found = np.flatnonzero((numbers >= 0) & (context >= 0)), np.full(len(numbers), -1, np.int64)
            keys = _pair_keys(context[both], numbers[both])
            order = np.argsort(keys)
            found[both[order]] = here.find(keys[order])[0]
            numbers = found
        else:
            numbers = here.longer(shorter, numbers, context)
        yield context, numbers


def _few(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _hash_parts(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.min_scalar_type((1 << bits) - 1))


def _offsets(found: list, n_parts: int) -> np.ndarray:
    sizes = np.zeros(n_parts + 1, np.int64)
    for row in found:
        sizes[row["part"] + 1] = row["n"]
    return np.cumsum(sizes)


def _count_words(texts: DataFrame, folder: str, bits: int) -> tuple[np.ndarray, int]:
    """Writes the words' hashes and counts; returns where each file's word numbers start, and all tokens."""

    def count(batches):
        return runs(((_hash_parts(hashes, bits), hashes, np.bincount(places, minlength=len(hashes)).astype(np.uint64))
                     for batch in batches for _, hashes, places, _ in tokens(batch.column(0))), 1 << bits)

    def write(table: pa.Table) -> pa.Table:
        part, (keys, counts) = table["part"][0].as_py(), gathered(table)
        save(folder, f"keys1-{part}", keys)
        save(folder, f"counts1-{part}", smallest(counts))
        return pa.table({"part": [part], "n": [len(keys)], "total": [int(counts.sum())]})

    found = texts.mapInArrow(count, "part long, n long, run binary").groupBy("part").applyInArrow(write, "part long, n long, total long").collect()
    return _offsets(found, 1 << bits), sum(row["total"] for row in found)


def _count_runs(texts: DataFrame, files: list[Files], bits: int, longest: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Writes the runs that are one word longer than the last of ``files``.

    Returns where each file's numbers start, how many runs occur once to four times, and how many of the
    shorter runs come after one to four different words.
    """
    folder, order, shorter = files[0].folder, len(files) + 1, files[-1]

    def of_texts(batches):
        for batch in batches:
            for _, hashes, places, starts in tokens(batch.column(0)):
                by_hash, numbers = np.argsort(hashes), np.empty(len(hashes), np.int64)
                numbers[by_hash] = files[0].find(hashes[by_hash])[0]
                word, end = numbers[places], numbers[-1]
                if order == 2:
                    # Frequent words give near numbers, which take fewer bytes to shuffle than their hashes.
                    pairs, counts = merged(_pairs(_before(word, starts, end), word), np.ones(len(word), np.uint64))
                    yield _hash_parts(pairs * np.uint64(FACTOR), bits), pairs, counts
                else:
                    *_, (_, suffix) = _run_numbers(files, word, starts, end)
                    part = np.searchsorted(shorter.offsets, suffix, side="right") - 1
                    keys = (suffix - shorter.offsets[part]) << CONTEXT_BITS | _before(suffix, starts, shorter.offsets[-1])
                    yield part.astype(np.min_scalar_type((1 << bits) - 1)), keys.astype(np.uint64), np.ones(len(keys), np.uint64)

    def write(table: pa.Table) -> pa.Table:
        part, (keys, counts) = table["part"][0].as_py(), gathered(table)
        after = []
        if order == 2:
            keys = keys * np.uint64(FACTOR)
            by_hash = np.argsort(keys)
            keys, counts = keys[by_hash], counts[by_hash]
            save(folder, f"keys2-{part}", keys)
        else:
            save(folder, f"contexts{order}-{part}", smallest(keys & np.uint64((1 << CONTEXT_BITS) - 1)))
            size = shorter.offsets[part + 1] - shorter.offsets[part]
            after = np.bincount((keys >> np.uint64(CONTEXT_BITS)).astype(np.int64), minlength=size)
            save(folder, f"starts{order}-{part}", smallest(np.append(0, np.cumsum(after))))
        if longest:
            # Few runs occur often: their counts lie apart, so that all others take a byte.
            often = np.flatnonzero(counts >= OFTEN)
            save(folder, f"counts{order}-{part}", np.minimum(counts, OFTEN).astype(np.uint8))
            save(folder, f"often{order}-{part}", np.stack([often.astype(np.uint64), counts[often]]))
        return pa.table({"part": [part], "n": [len(keys)], "few": [_few(counts)], "after": [_few(np.array(after))]})

    found = (texts.mapInArrow(lambda batches: runs(of_texts(batches), 1 << bits), "part long, n long, run binary").groupBy("part")
             .applyInArrow(write, "part long, n long, few array<long>, after array<long>").collect())
    return _offsets(found, 1 << bits), *(sum((np.array(row[c]) for row in found), np.zeros(4)) for c in ("few", "after"))


def _sum_up_contexts(spark: SparkSession, shorter: Files, here: Files, longest: bool) -> np.ndarray:
    """Writes what follows each of the ``shorter`` runs, and for words also how many words each follows.

    Returns how many words follow one, two, three, four, and three or more different words.
    """
    ends = shorter.offsets.copy()
    ends[-1] += 1

    def summary(part: int, kind: int, keys: np.ndarray, *sums: np.ndarray):
        """Rows for the files of shorter runs; the first part has one for every file, so that each is written."""
        cuts = np.searchsorted(keys, ends)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a or part == 0:
                yield {"part": i, "kind": kind, "n": int(b - a), "run": packed(keys[a:b], *(s[a:b] for s in sums))}

    def read(batches):
        for part in (i for batch in batches for i in batch.column(0).to_pylist()):
            n, after = int(here.offsets[part + 1] - here.offsets[part]), np.zeros(0, np.int64)
            if here.order == 2:
                numbers = (here.load("keys2", part) if n else np.zeros(0, np.uint64)) * np.uint64(INVERSE)
                before, after = numbers >> np.uint64(32), np.sort(numbers & np.uint64(0xFFFFFFFF))
            else:
                before = here.load(f"contexts{here.order}", part) if n else np.zeros(0, np.int64)
            counts = here.counts(np.arange(here.offsets[part], here.offsets[part + 1]), longest)
            order = np.argsort(before)
            before, counts = before[order].astype(np.int64), counts[order]
            first = np.flatnonzero(np.diff(before, prepend=-1))
            sums = [np.add.reduceat(c, first) if n else c for c in (counts, *((np.minimum(counts, 3) == k).astype(np.int64) for k in (1, 2, 3)))]
            rows = list(summary(part, 1, before[first], *sums))
            if here.order == 2:
                first = np.flatnonzero(np.diff(after.astype(np.int64), prepend=-1))
                rows += summary(part, 2, after[first].astype(np.int64), np.diff(np.append(first, len(after))))
            yield from pa.Table.from_pylist(rows, pa.schema([("part", pa.int64()), ("kind", pa.int64()), ("n", pa.int64()), ("run", pa.binary())])).to_batches()

    def write(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        sums, follows = np.zeros((ends[part + 1] - shorter.offsets[part], 4), np.int64), np.zeros(ends[part + 1] - shorter.offsets[part], np.int64)
        for kind, n, run in zip(*(table[c].to_pylist() for c in ("kind", "n", "run"))):
            keys, *values = unpacked(run, n, 5 if kind == 1 else 2)
            at = keys.astype(np.int64) - shorter.offsets[part]
            if kind == 1:
                sums[at] += np.array(values, np.int64).T
            else:
                follows[at] += values[0].astype(np.int64)
        # Few different rows occur, so each run has only the number of its row.
        coded = pa.Array.from_buffers(pa.binary(32), len(sums), [None, pa.py_buffer(sums)]).dictionary_encode()
        save(shorter.folder, f"kinds{shorter.order}-{part}", np.frombuffer(b"".join(coded.dictionary.to_pylist()), np.int64).reshape(-1, 4))
        save(shorter.folder, f"kind{shorter.order}-{part}", smallest(coded.indices.to_numpy()))
        if here.order == 2:
            save(shorter.folder, f"follows-{part}", smallest(follows))
        return pa.table({"few": [[*_few(follows), int((follows >= 3).sum())]]})

    found = (spark.range(0, 1 << here.bits, 1, 1 << here.bits).mapInArrow(read, "part long, kind long, n long, run binary")
             .groupBy("part").applyInArrow(write, "few array<long>").collect())
    return sum((np.array(row["few"]) for row in found), np.zeros(5))


def learn(docs: DataFrame, folder: str, order: int = ORDER) -> WordModel:
    """Learns runs of up to ``order`` words (2 at least) from all texts of ``docs``.

    The model's arrays go to ``folder``, which all machines mount.
    """
    if order < 2:
        raise ValueError("the model needs runs of two words at least")
    spark = docs.sparkSession
    short_batches(spark)
    texts, word_bits = docs.select(F.col("text").cast("string")), _bits(docs.count() / DOCUMENTS_PER_FILE)
    word_offsets, n_tokens = _count_words(texts, folder, word_bits)
    if word_offsets[-1] >= 1 << 32:
        raise ValueError("the corpus has more different words than pairs of 32-bit numbers can name")
    bits, taken_off = _bits(n_tokens / TOKENS_PER_FILE), []
    if not n_tokens:
        return WordModel(folder, word_bits, word_offsets, bits, [], 0, [discounts(np.zeros(4))], 1.0)
    files = [Files(folder, 1, word_bits, word_offsets)]
    for n in range(2, order + 1):
        if n > 2 and (files[-1].offsets[-1] >= 1 << CONTEXT_BITS or np.diff(files[-1].offsets).max() >= 1 << 64 - CONTEXT_BITS):
            raise ValueError(f"the corpus has more different runs of {n - 1} words than keys of longer runs can name")
        offsets, few, after = _count_runs(texts, files, bits, n == order)
        files.append(Files(folder, n, bits, offsets))
        if n > 2:
            taken_off.append(discounts(after))
    taken_off.append(discounts(few))
    for shorter, here in zip(files[1:], files[2:]):
        _sum_up_contexts(spark, shorter, here, here.order == order)
    of_words = _sum_up_contexts(spark, files[0], files[1], order == 2)
    word_discounts = discounts(of_words[:4])
    taken = word_discounts[1:] @ np.array([of_words[0], of_words[1], of_words[4]])
    return WordModel(folder, word_bits, word_offsets, bits, [f.offsets for f in files[1:]], n_tokens, [word_discounts, *taken_off],
                     taken / files[1].offsets[-1])


def log_probabilities(model: WordModel, texts: pa.Array, files: list[Files] | None = None) -> Iterator[tuple]:
    """For each group of texts: tokens, known tokens, and log10 probabilities by counts alone and by the model."""
    files = files or model.files()
    pairs = max(1, model.run_offsets[0][-1]) if model.run_offsets else 1
    for _, hashes, places, starts in tokens(texts):
        order = np.argsort(hashes)
        found = np.zeros((3, len(hashes)), np.int64)
        found[:, order] = files[0].find(hashes[order], "counts1", "follows")
        number, count, follows = found
        single = model.even_share / (model.words + 1) + np.maximum(0, follows - model.discounts[0][np.minimum(follows, 3)]) / pairs
        p = single[places]
        for shorter, here, taken, (context, numbers) in zip(files, files[1:], model.discounts[1:], _run_numbers(files, number[places], starts, number[-1])):
            total, *kinds = shorter.contexts(context)
            together = here.counts(numbers, here is files[-1])
            p = (np.maximum(0, together - taken[np.minimum(together, 3)]) / np.maximum(total, 1)
                 + np.where(total > 0, taken[1:] @ np.array(kinds) / np.maximum(total, 1), 1.0) * p)
        base = np.log10((count + 1) / (model.tokens + model.words + 1))
        yield (np.diff(np.append(starts, len(places))), np.add.reduceat((count[places] > 0).astype(np.int64), starts),
               np.add.reduceat(base[places], starts), np.add.reduceat(np.log10(p), starts))


def scored(docs: DataFrame, model: WordModel) -> DataFrame:
    """The probability of every text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens that the model
    has seen), ``train_tokens``, ``base_score`` (log10 probability by add-one word counts), ``score`` (log10 probability by the model) and
    ``perplexity`` for each token.  Null, empty and blank texts have one token, the end.
    """

    def of_batches(batches):
        files = model.files()
        for batch in batches:
            if len(batch):
                n, known, base, score = map(np.concatenate, zip(*log_probabilities(model, batch.column(1), files)))
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n, known, np.full(len(n), model.tokens), base, score, 10 ** (-score / n)))],
                                                 ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    short_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of_batches, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of all documents under a model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(~is_held_out(7, 2)), local_path(run_folder(spark, "word-model")))
    return scored(docs, model).select("doc_id", is_held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                      "base_score", "score", "perplexity")
