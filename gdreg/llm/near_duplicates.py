"""Near-duplicate documents: circulant MinHash, banding and exact verification.

Two permutations make a whole signature: the first scatters a document's
shingles over a ring, the second gives each place on the ring a rank.  The k-th
coordinate is the least rank after turning the ring by k places, so one shingle's
ranks for all coordinates lie side by side in memory.  Documents that agree on a
band of coordinates are candidates, and a link is confirmed on the full shingle
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gdreg.llm.columns import stored
from gdreg.llm.components import connected_components
from gdreg.llm.text_batches import distinct, pieces

#: Two documents with a similarity of 0.8 share no band once in 200,000 times.
BANDS, ROWS = 40, 6
#: Pairs still apart, for each row in a bucket, that are few enough to list them all.
PAIRS_PER_ROW = 8
#: About so many sets, and shingles in them, make a block of a crowded bucket.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 250_000
_RING_BITS = 20
_SEED = 42
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Shingles whose ranks are looked up at once.
_CHUNK = 4096


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every bit over all."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    return (values ^ (values >> np.uint64(29))) * _BASE


def _letters() -> np.ndarray:
    """A random number for each byte; capitals A to Z count as small letters."""
    numbers = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)
    numbers[ord("A") : ord("Z") + 1] = numbers[ord("a") : ord("z") + 1]
    return numbers


def word_hashes(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and how many words each text has."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    line = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data else np.empty(0, np.uint8)
    edges = edges - edges[0]
    inside = np.concatenate([[False], ~_SPACE[line], [False]])
    cut = np.zeros(len(line) + 1, bool)
    cut[edges] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    # Polynomials in an odd base: a word's sum, taken from the running sum, is moved to place 0.
    powers = np.cumprod(np.full(len(line) + 1, _BASE, np.uint64))
    inverses = np.cumprod(np.full(len(line) + 1, _BASE_INVERSE, np.uint64))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[line] * powers[:-1])])
    words = mixed((running[ends] - running[starts]) * inverses[starts])
    return words, np.diff(np.searchsorted(starts, edges))


def shingle_sets(texts: pa.Array, size: int, letters: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct hashed shingles of ``size`` words of each text.

    A text with fewer words is one shingle; one without words has none.
    """
    words, counts = word_hashes(texts, letters)
    runs, grown = {}, np.zeros(len(words), np.uint64)
    for n in range(1, size + 1):
        grown = grown[: max(0, len(words) - n + 1)] * _ODD + words[n - 1 :]
        runs[n] = grown
    for start, count in zip((np.cumsum(counts) - counts).tolist(), counts.tolist()):
        n = min(size, count)
        yield distinct(mixed(runs[n][start : start + count - n + 1] + np.uint64(n))) if n else runs[size][:0]


class Sketcher:
    """Signatures of shingle sets, as one hash for each band."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS):
        random = np.random.default_rng(_SEED)
        ranks = random.permutation(1 << _RING_BITS).astype(np.int32)
        length = bands * rows
        self.turned = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: length - 1]]), length)
        self.bands, self.rows = bands, rows
        self.factors = random.integers(1, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)

    def sketch(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """One hash for each band, and the lowest byte of every coordinate."""
        places = distinct((shingles * _ODD) >> np.uint64(64 - _RING_BITS))
        chunks = [self.turned[places[i : i + _CHUNK]].min(axis=0) for i in range(0, len(places), _CHUNK)]
        signature = np.minimum.reduce(chunks)
        rows = signature.astype(np.uint64).reshape(self.bands, self.rows) * self.factors
        bands = mixed(rows.sum(axis=1) + np.arange(self.bands, dtype=np.uint64)).view(np.int64)
        return bands, signature.astype(np.uint8).tobytes()


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` by the size of its shingle set, a 128-bit id of the set, and its sketch."""
    names = ["n", "set_a", "set_b", "bands", "signature"]

    @F.arrow_udf("n long, set_a long, set_b long, bands array<long>, signature binary")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sketcher, letters = Sketcher(), _letters()
        for texts in batches:
            n, ids, bands, ends, signatures = [], [], [np.empty(0, np.int64)], [0], []
            for piece in pieces(texts):
                for shingles in shingle_sets(piece, size, letters):
                    n.append(len(shingles))
                    ids.append((mixed(shingles).sum(), mixed(shingles ^ _ODD).sum()))
                    found, signature = sketcher.sketch(shingles) if len(shingles) else (bands[0], b"")
                    bands.append(found)
                    signatures.append(signature)
                    ends.append(ends[-1] + len(found))
            pair = np.array(ids, np.uint64).reshape(-1, 2).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(bands)))
            columns = [pa.array(n, pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1]), lists, pa.array(signatures, pa.binary())]
            yield pa.StructArray.from_arrays(columns, names)

    return docs.withColumn("found", sketched("text")).select("key", "found.*")


def promising(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures do not rule out a similarity of ``percent`` hundredths.

    The share of equal coordinates estimates the similarity; a pair goes only when it
    lies more than six standard deviations too low.
    """
    length, share = BANDS * ROWS, percent / 100
    least = length * share - 6 * (length * share * (1 - share)) ** 0.5

    @F.arrow_udf("boolean")
    def near(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, length) for side in (left, right))
        return pa.array((x == y).sum(axis=1) >= least)

    left = signatures.select(F.col("key").alias("a"), F.col("signature").alias("signature_a"))
    right = signatures.select(F.col("key").alias("b"), F.col("signature").alias("signature_b"))
    return pairs.join(left, "a").join(right, "b").where(near("signature_a", "signature_b")).select("a", "b")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are at least ``percent`` hundredths alike."""

    @F.arrow_udf("boolean")
    def alike(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        letters = _letters()
        for left, right in batches:
            verdicts, at = [], 0
            for piece in pieces(left):
                others = right.slice(at, len(piece))
                for x, y in zip(shingle_sets(piece, size, letters), shingle_sets(others, size, letters)):
                    shared = len(x) + len(y) - len(distinct(np.concatenate([x, y])))
                    verdicts.append(100 * shared >= percent * (len(x) + len(y) - shared))
                at += len(piece)
            yield pa.array(verdicts, pa.bool_())

    left = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(alike("text_a", "text_b")).select("a", "b")


def _sizes_allow(one: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can be so similar at all."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * percent


def _pivot_pairs(members: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Every set of a bucket (``a``) with the bucket's pivot (``b``)."""
    met = members.join(pivots, "band").where((F.col("key") != F.col("pivot.key")) & _sizes_allow("n", "pivot.n", percent))
    return met.select(F.col("key").alias("a"), F.col("pivot.key").alias("b")).distinct()


def _remaining_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs of a bucket that are still apart; sets outside its largest family lead."""
    few = rows.where("leads").select("band", F.col("key").alias("a"), F.col("root").alias("root_a"), F.col("n").alias("n_a"))
    met = few.join(rows, "band").where((F.col("root") != F.col("root_a")) & _sizes_allow("n", "n_a", percent))
    return met.where(~F.col("leads") | (F.col("a") < F.col("key"))).select("a", F.col("key").alias("b")).distinct()


def alike_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` (rows) and ``right`` (columns) are at least ``percent`` hundredths alike.

    Shared elements are counted for all pairs at once, by products of 0/1 matrices over
    a slice of the elements at a time.
    """
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets]), len(sets)) for sets in (left, right)]
    both = np.intersect1d(distinct(sides[0][0]), distinct(sides[1][0]), assume_unique=True)
    shared = np.zeros((len(left), len(right)))
    for start in range(0, len(both), _CHUNK):
        slice_ = both[start : start + _CHUNK]
        holds = []
        for values, owners, count in sides:
            at = np.minimum(np.searchsorted(slice_, values), len(slice_) - 1)
            found = slice_[at] == values
            matrix = np.zeros((count, len(slice_)), np.float32)
            matrix[owners[found], at[found]] = 1
            holds.append(matrix)
        shared += holds[0] @ holds[1].T
    total = np.add.outer([len(x) for x in left], [len(x) for x in right])
    return 100 * shared >= percent * (total - shared)


def spanning_links(alike: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """So few of the ``alike`` pairs (rows, columns) that they still connect all families they connect.

    ``left`` and ``right`` are the families of rows and columns.  Returns the chosen rows and
    columns, fewer than there are families, and each row's family after that: the least
    one that it is now connected with.
    """
    names, family = np.unique(np.concatenate([left, right]), return_inverse=True)
    i, j = np.nonzero(alike & (left[:, None] != right[None, :]))
    pair = np.full((len(names), len(names)), -1)
    a, b = family[i], family[len(left) + j]
    pair[a, b] = np.arange(len(i))
    pair[b, a] = np.arange(len(i))
    least, chosen = np.full(len(names), -1), [np.empty(0, np.int64)]
    for first in range(len(names)):
        reached = [first] if least[first] < 0 else []
        least[reached] = first
        while reached:
            near = pair[reached.pop()]
            new = np.flatnonzero((near >= 0) & (least < 0))
            least[new] = first
            reached += new.tolist()
            chosen.append(near[new])
    kept = np.concatenate(chosen)
    return i[kept], j[kept], names[least[family[: len(left)]]]


def _block_links(rows: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between sets of crowded buckets that are still apart, found block by block.

    A bucket is cut into blocks of bounded size.  Each block first connects its own sets to
    families; then blocks are compared with one another, dealt by bucket and block.  Only
    links that connect two families leave a task, so there are about as many as sets.
    """
    places = "array<struct<i int, j int>>"
    places_type = pa.list_(pa.struct([("i", pa.int32()), ("j", pa.int32())]))

    def listed(i: np.ndarray, j: np.ndarray) -> list[dict]:
        return [{"i": x, "j": y} for x, y in zip(i.tolist(), j.tolist())]

    @F.arrow_udf(f"struct<families array<long>, links {places}>")
    def within(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        letters = _letters()
        for batch in batches:
            families, links = [], []
            for held, family in zip(*batch):
                sets = list(shingle_sets(held.values, size, letters))
                i, j, joined = spanning_links(alike_sets(sets, sets, percent), *[family.values.to_numpy()] * 2)
                families.append(joined)
                links.append(listed(i, j))
            yield pa.StructArray.from_arrays([pa.array(families, pa.list_(pa.int64())), pa.array(links, places_type)], ["families", "links"])

    @F.arrow_udf(places)
    def between(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        letters = _letters()
        for batch in batches:
            links = []
            for *sides, later in zip(*batch):
                texts, families, leads = zip(*[[column.values for column in side] for side in (sides[:3], sides[3:])])
                leads = [lead.to_numpy(zero_copy_only=False) for lead in leads]
                # Two leading sets meet once, when the later block is on the right.
                picked = [np.flatnonzero(leads[0]), np.flatnonzero(~leads[1] | later.as_py())]
                if not len(picked[0]) or not len(picked[1]):
                    links.append([])
                    continue
                sets = [list(shingle_sets(text.take(pa.array(at)), size, letters)) for text, at in zip(texts, picked)]
                i, j, _ = spanning_links(alike_sets(*sets, percent), *[family.to_numpy()[at] for family, at in zip(families, picked)])
                links.append(listed(picked[0][i], picked[1][j]))
            yield pa.array(links, places_type)

    held = rows.join(texts, "key").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    member = F.struct("key", F.xxhash64("root").alias("family"), "leads", "text")
    blocks = held.groupBy("band", "block", "blocks").agg(F.collect_list(member).alias("sets"))
    blocks = blocks.select("band", "block", "blocks", "sets.key", "sets.text", "sets.leads", within("sets.text", "sets.family").alias("found"))
    blocks = stored(blocks, "bucket-blocks").select("*", "found.families", "found.links").drop("found")
    inner = blocks.select("key", F.explode("links").alias("link")).select(F.get("key", F.col("link.i")).alias("a"), F.get("key", F.col("link.j")).alias("b"))
    sides = ["key", "text", "families", "leads"]
    left = blocks.where(F.exists("leads", lambda x: x)).select("band", F.col("block").alias("from"), *[F.col(c).alias(f"{c}_a") for c in sides], F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    met = left.where(F.col("block") != F.col("from")).join(blocks.select("band", "block", *sides), ["band", "block"])
    links = between("text_a", "families_a", "leads_a", "text", "families", "leads", F.col("block") > F.col("from"))
    outer = met.select("key_a", "key", F.explode(links).alias("link"))
    return inner.union(outer.select(F.get("key_a", F.col("link.i")), F.get("key", F.col("link.j"))))


def find_links(members: DataFrame, signatures: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar sets sharing a bucket.

    ``members`` has one row (``band``, ``key``, ``n``, ``degree``) for each set in a bucket.
    First every bucket compares one pivot with the others: the set that meets most sets in
    all its buckets, so rather the original of a family than one of its copies.  Sets
    linked with the same pivot are a family and need no further comparison.  Where few
    pairs for the number of rows are still apart, they are compared one by one, and in
    crowded buckets block by block.
    """

    def linked(pairs: DataFrame) -> DataFrame:
        near = stored(promising(pairs, signatures, percent), "candidate-pairs")
        return stored(confirmed(near, texts, size, percent), "confirmed-links")

    pivots = members.groupBy("band").agg(F.max(F.struct("degree", "key", "n")).alias("pivot"))
    links = linked(_pivot_pairs(members, pivots, percent))
    families = links.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("root"))
    rest = members.join(pivots, "band").where(F.col("key") != F.col("pivot.key")).select("band", "key", "n")
    rest = rest.join(families, "key", "left").withColumn("root", F.coalesce("root", "key"))
    counts = rest.groupBy("band", "root").agg(F.count("*").cast("double").alias("held"), F.sum("n").alias("n"))
    bands = counts.groupBy("band").agg(
        F.sum("held").alias("all"), F.sum(F.col("held") * F.col("held")).alias("same"),
        F.sum("n").alias("shingles"), F.max(F.struct("held", "root"))["root"].alias("largest"),
    ).where(F.col("all") * F.col("all") > F.col("same"))
    blocks = F.ceil(F.greatest(F.col("all") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES))
    crowded = F.col("all") * F.col("all") - F.col("same") > 2 * PAIRS_PER_ROW * F.col("all")
    bands = bands.select("band", "largest", blocks.alias("blocks"), crowded.alias("crowded"))
    rest = stored(rest.join(bands, "band").withColumn("leads", F.col("root") != F.col("largest")).drop("largest"), "bucket-members")
    links = links.union(linked(_remaining_pairs(rest.where(~F.col("crowded")), percent)))
    return links.union(_block_links(rest.where("crowded"), texts, size, percent))


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two texts are linked when their sets of ``size``-word shingles have at least
    ``percent`` hundredths in common (intersection by union; words end at ASCII white
    space, A to Z count as small letters).  Returns one row per row of ``docs``: ``key``,
    ``n_shingles``, ``component_id`` (the least key reachable over links) and ``kept``,
    true for that document alone.

    A text with fewer words than ``size`` is one shingle.  Null, empty and blank texts
    have none and are linked with nothing, and so are rows without a key, which are kept.
    Rows that repeat key and text get equal results.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    sketches = stored(sketch(rows, size), "sketches")
    # Equal sets are one class from here on, so exact copies cost nothing more.
    same_set = ["set_a", "set_b", "n"]
    classes = sketches.where((F.col("n") > 0) & F.col("key").isNotNull()).groupBy(*same_set).agg(
        F.min("key").alias("class_key"), F.first("bands").alias("bands"), F.first("signature").alias("signature")
    )
    classes = stored(classes, "classes")
    buckets = classes.select(F.col("class_key").alias("key"), "n", F.explode("bands").alias("band"))
    crowds = buckets.groupBy("band").agg(F.count("*").alias("held")).where(F.col("held") > 1)
    met = stored(buckets.join(crowds, "band"), "buckets")
    degrees = stored(met.groupBy("key").agg(F.sum("held").alias("degree")), "degrees")
    texts = stored(rows.join(degrees, "key", "left_semi"), "candidate-texts")
    signatures = classes.select(F.col("class_key").alias("key"), "signature")
    roots = connected_components(find_links(met.drop("held").join(degrees, "key"), signatures, texts, size, percent))
    groups = classes.select(*same_set, "class_key").join(roots, F.col("class_key") == F.col("node"), "left")
    groups = groups.select(*same_set, F.coalesce("root", "class_key").alias("class_key"))
    found = sketches.drop("bands", "signature").join(groups, same_set, "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("class_key", "key"))
    return found.select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least key."""
    groups = group_near_duplicates(docs, size, percent, key, text)
    dropped = groups.where(~F.col("kept")).select(F.col(key).alias("_dropped"))
    return docs.join(dropped, F.col(f"`{key}`") == F.col("_dropped"), "left_anti")
