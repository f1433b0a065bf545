"""Exact Jaccard join of documents as sets of word n-grams: all links, and the groups they form.

Two documents link if their sets' Jaccard similarity reaches a threshold t. The join finds
every link between different sets without comparing all pairs.

1. Partitions send Golomb-coded shingle hashes to the owners of hash ranges. Owners count, for
   every document, how many of its shingles any other document has. A document with a partner
   shares at least t of its shingles, so most documents end here, without a look at pairs.
2. Equal sets are one set from here on. Each remaining set puts the rarest (1 - t) of its
   shingles into index lists; linked sets meet in at least one list. A set whose place in a list
   shows that too many of its shingles are rarer, hence not shared, is skipped there. This
   empties the lists of large groups whose members have each been changed too much to link.
3. Lists are ordered by set size, so a set looks only at the block of lists that its size
   allows. There it is compared with one leader, the set with the fewest rarer shingles: in a
   group of changed copies, the one closest to the original.
4. Further answers come from those already computed. The Jaccard distance obeys the triangle
   inequality: followers x and y of one leader l are linked if d(x, l) + d(y, l) <= 1 - t, and
   not linked if |d(x, l) - d(y, l)| > 1 - t. To find the groups, sets that are already in one
   group are not compared again. To count links, the followers of a leader are put into blocks by
   their distance from it. Pairs of blocks are settled as a whole where distances allow, and
   else compared by one matrix product, which returns a count for each set, not a row for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import broadcast_up_to, keep_rows, row_hash, shuffle_partitions, store, store_in_small_batches, utf8
from tallyspark.llm.components import connected_components
from tallyspark.llm.exact_copies import golomb_decode, golomb_encode

_SENT_TOGETHER = 1_000_000  # shingles a task holds before it sends them
_TEXT_PER_OWNER = 30_000_000  # bytes whose shingles one owner receives, about
_MIX = np.uint64(0x9E3779B97F4A7C15)
_KEYS_TO_BROADCAST = 1_000_000
_BLOCK = 256  # sets compared with as many others at once
_COLUMNS = 8_192  # shingles of a matrix
_PAIRS_TOGETHER = 50


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words, in lower case (A-Z).

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    from xxhash import xxh64_intdigest
    tokens = text.lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(xxh64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    runs = np.full(len(tokens) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ single[i:len(tokens) - size + 1 + i]) * _MIX
        runs ^= runs >> np.uint64(32)
    runs.sort()
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def _least_common(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of ``size`` shares at least with any partner."""
    return -(-percent * size // 100)


def count_shared(hashes: Iterable[bytes], places: Iterable[bytes]) -> list[bytes]:
    """For every message, how many of its hashes at each place occur more than once in all messages.

    A message has Golomb-coded hashes, each with its rank added, and their places (unsigned, 32
    bits), as has the answer. The hashes of all messages are held twice at most, besides those that are shared.
    """
    places = [np.frombuffer(p, np.uint32) for p in places]
    ends = np.cumsum([len(p) for p in places]).tolist()
    every = np.empty(ends[-1], np.int64)
    for message, p, end in zip(hashes, places, ends):
        every[end - len(p):end] = golomb_decode(message) - np.arange(len(p))
    ordered = np.sort(every)
    again = ordered[1:] == ordered[:-1]
    again[1:] &= ordered[1:-1] != ordered[:-2]  # of a hash's repetitions, the first
    twice = ordered[1:][again]
    del ordered, again
    counts = []
    for p, end in zip(places, ends):
        values = every[end - len(p):end]
        shared = twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values if len(twice) else np.zeros(len(p), bool)
        counts.append(np.bincount(p[shared], minlength=p.max() + 1).astype(np.uint32).tobytes())
    return counts


def _shared_shingles(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, key, n_shingles, digest (of the set) and how many shingles occur elsewhere too."""
    size = docs.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    owners = max(shuffle_partitions(docs), math.ceil(size.bytes / _TEXT_PER_OWNER))
    bits = min(60, math.ceil(math.log2(size.rows + 2)) + 22)
    names = ["doc_id", "key", "n_shingles", "digest", "sender", "place", "owner", "hashes", "places"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest
        sender = TaskContext.get().partitionId() << 20
        met: dict[bytes, list[int]] = {}  # digest: place and times
        held, owned, size = [], [], 0
        rows: list[tuple] = []

        def messages() -> list[tuple]:
            if not held:
                return []
            values = np.concatenate(held) >> np.uint64(64 - bits)
            places = np.repeat(np.array(owned, np.uint32), [len(h) for h in held])
            order = np.argsort(values, kind="stable")
            values, places = values[order].astype(np.int64), places[order]
            cuts = np.searchsorted(values, [-(-(i << bits) // owners) for i in range(owners + 1)])
            return [(None, None, None, None, sender, None, i,
                     golomb_encode(values[a:b] + np.arange(b - a)), places[a:b].tobytes())
                    for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for doc_id, key, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found = shingle_hashes(text, words)
                digest = xxh3_128_digest(found.tobytes())
                known = met.setdefault(digest, [len(met), 0])
                known[1] += 1
                if known[1] <= 2 and len(found):  # a second copy makes its shingles shared; more change nothing
                    held.append(found)
                    owned.append(known[0])
                    size += len(found)
                rows.append((doc_id, key, len(found), digest, sender, known[0], None, None, None))
                if size > _SENT_TOGETHER:
                    yield batch_of(rows + messages())
                    sender, size = sender + 1, 0
                    met.clear(), held.clear(), owned.clear(), rows.clear()
            if rows:
                yield batch_of(rows)
                rows.clear()
        if held:
            yield batch_of(messages())

    def count(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sender": group["sender"], "counts": count_shared(group["hashes"], group["places"])})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(c, np.uint32) for c in group["counts"]]
        total = np.zeros(max(map(len, parts)), np.int64)
        for p in parts:
            total[:len(p)] += p
        return pd.DataFrame({"sender": group["sender"].iloc[0], "place": np.arange(len(total)), "shared": total})

    schema = "doc_id long, key long, n_shingles int, digest binary, sender long, place int, owner int, hashes binary, places binary"
    sent = store_in_small_batches(docs.select(F.col("doc_id").cast("long"), row_hash(docs).alias("key"), utf8("text").alias("text")).mapInArrow(send, schema), "shingles")
    shared = (sent.where("owner is not null").select("owner", "sender", "hashes", "places").groupBy("owner")
              .applyInPandas(count, "sender long, counts binary").groupBy("sender").applyInPandas(add, "sender long, place int, shared long"))
    return (sent.where("owner is null").select(*names[:6]).join(shared, ["sender", "place"], "left")
            .select("doc_id", "key", "n_shingles", "digest", F.coalesce("shared", F.lit(0)).alias("shared")))


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``common``, the size of the intersection, to pairs a, b."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(common, pa.int64())], ["a", "b", "n_a", "n_b", "common"])

    side = lambda s: sets.select(F.col("key").alias(s), F.col("n").alias(f"n_{s}"), F.col("hashes").alias(f"hashes_{s}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "hashes_a", "hashes_b")
    return both.mapInArrow(meet, "a long, b long, n_a long, n_b long, common long")


def _links(compared: DataFrame, percent: int) -> DataFrame:
    return compared.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common")))


@dataclass
class LinkedSets:
    """``rows``: doc_id, key (the row's hash), n_shingles and digest (of its set) of every row.
    ``same``: digest, set_key (the least key of its rows), least_id and copies of each distinct
    set that may have a partner. ``groups``: node (a set key) and component of every linked set.
    ``sets``, ``lists`` and ``followed``: the sets' shingles, index lists and leaders."""
    rows: DataFrame
    same: DataFrame
    groups: DataFrame
    sets: DataFrame
    lists: DataFrame
    followed: DataFrame


def find_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> LinkedSets:
    """The distinct shingle sets of ``docs`` (doc_id, text) and the groups that links make of them."""
    rows = store(_shared_shingles(docs, words), "shared-shingles")
    # Equal sets have one key. A row may have a partner only if enough of its shingles are shared.
    close = rows.where((F.col("n_shingles") > 0) & (100 * F.col("shared") >= percent * F.col("n_shingles")))
    same = store(close.groupBy("digest").agg(F.min("key").alias("set_key"), F.min("doc_id").alias("least_id"), F.count("*").alias("copies")), "equal-sets")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(t, words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(f) for f in found], pa.int64()),
                                              pa.array([f.tobytes() for f in found], pa.binary())], ["key", "n", "hashes"])

    keys = same.select(F.col("set_key").alias("key"))
    texts = docs.select(row_hash(docs).alias("key"), utf8("text").alias("text")).join(broadcast_up_to(keys, _KEYS_TO_BROADCAST), "key", "left_semi")
    sets = store_in_small_batches(texts.mapInArrow(read_sets, "key long, n long, hashes binary").dropDuplicates(["key"]), "sets")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)),
                                              pa.array(np.repeat(batch.column(0).to_numpy(), n)), pa.array(np.repeat(n, n))], ["shingle", "key", "n"])

    shingles = sets.mapInArrow(spread, "shingle long, key long, n long")
    times = shingles.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    rare_first = Window.partitionBy("key").orderBy(F.coalesce("times", F.lit(1)), "shingle")
    reach = math.ceil(-math.log(percent / 100) * 1e6) + 1
    in_reach = Window.partitionBy("shingle").orderBy("log_n").rangeBetween(-reach, reach)
    need = lambda n, m: F.ceil(percent * (n + m) / (100 + percent) - 1e-9)
    lists = (shingles.join(times, "shingle", "left").withColumn("at", F.row_number().over(rare_first).cast("long") - 1)
             .where(F.col("times").isNotNull() & (F.col("at") <= F.col("n") - F.ceil(percent * F.col("n") / 100)))
             .withColumn("log_n", (F.log("n") * 1e6).cast("long")).withColumn("least_n", F.min("n").over(in_reach))
             .where(F.col("at") <= F.col("n") - need(F.col("n"), F.col("least_n")))
             .withColumn("leader", F.min(F.struct("at", "key")).over(in_reach)["key"])
             .withColumn("in_list", F.count("*").over(Window.partitionBy("shingle"))).where("in_list > 1"))
    lists = store_in_small_batches(lists.select("shingle", "key", "n", "at", "leader"), "index-lists")
    leaders = (lists.where("leader <> key").groupBy("key", "leader").count().groupBy("key")
               .agg(F.max(F.struct("count", "leader")).alias("most")).select(F.col("key").alias("a"), F.col("most.leader").alias("b")))
    compared = store_in_small_batches(_compare(leaders, sets), "compared-leaders")
    links = _links(compared, percent).select("a", "b")
    groups = store(connected_components(links), "leader-groups")

    followed = compared.select(F.col("a").alias("key"), F.col("b").alias("of"), F.col("n_a").alias("n"),
                               (1 - F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("distance"))
    itself = sets.select("key", F.col("key").alias("of"), F.lit(0.0).alias("distance")).join(followed.select("key"), "key", "left_anti")
    member = sets.select("key").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "key", F.coalesce("component", "key").alias("component")).join(followed.drop("n").unionByName(itself), "key")
    open_lists = Window.partitionBy("shingle")
    entries = store(lists.select("shingle", "key", "n", "at").join(member, "key")
                    .withColumn("mixed", F.min("component").over(open_lists) < F.max("component").over(open_lists)).where("mixed").drop("mixed"), "open-lists")
    x, y = entries.alias("x"), entries.alias("y")
    left = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.key") < F.col("y.key"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
                   & (F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= need(F.col("x.n"), F.col("y.n")))
                   & ((F.col("x.of") != F.col("y.of")) | (F.abs(F.col("x.distance") - F.col("y.distance")) <= 1 - percent / 100 + 1e-9)))
            .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())
    more = _links(_compare(store(left, "open-pairs"), sets), percent).select("a", "b")
    links = store_in_small_batches(links.unionByName(more), "links")
    groups = store(connected_components(links), "groups")
    return LinkedSets(rows, same, groups, sets, lists, followed)


def _in_blocks(found: LinkedSets, percent: int) -> DataFrame:
    """Sets with a place in the index lists: key, family (their leader), distance and block. A block
    holds about ``_BLOCK`` followers with similar distances from their leader."""
    keys = found.lists.select("key").distinct()
    place = keys.join(found.followed.select("key", F.col("of").alias("family"), "distance"), "key", "left").select(
        "key", F.coalesce("family", "key").alias("family"), F.coalesce("distance", F.lit(0.0)).alias("distance"))
    place = place.withColumn("band", F.floor(F.col("distance") / ((1 - percent / 100) / 4 + 1e-6)))
    sizes = place.groupBy("family", "band").agg(F.ceil(F.count("*") / _BLOCK).alias("parts"))
    return place.join(sizes, ["family", "band"]).select(
        "key", "family", "distance", F.xxhash64("family", "band", F.pmod(F.xxhash64("key"), F.col("parts"))).alias("block"))


def _block_pairs(found: LinkedSets, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs a <= b of blocks that may hold linked sets: those of one leader, unless their distances
    from it differ too much, and those that meet in an index list."""
    blocks = placed.groupBy("family", "block").agg(F.min("distance").alias("low"), F.max("distance").alias("high"))
    x, y = blocks.alias("x"), blocks.alias("y")
    apart = 1 - percent / 100 + 1e-9
    same = x.join(y, (F.col("x.family") == F.col("y.family")) & (F.col("x.block") <= F.col("y.block"))
                  & (F.col("x.low") - F.col("y.high") <= apart) & (F.col("y.low") - F.col("x.high") <= apart))
    # Within a list, a block is as good as its best set: sizes must match, and enough shingles must be left.
    met = (found.lists.join(placed.select("key", "family", "block"), "key").groupBy("shingle", "family", "block")
           .agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("n") - F.col("at")).alias("left"))
           .withColumn("families", F.min("family").over(Window.partitionBy("shingle")) < F.max("family").over(Window.partitionBy("shingle"))).where("families"))
    x, y = met.alias("x"), met.alias("y")
    other = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.block") < F.col("y.block")) & (F.col("x.family") != F.col("y.family"))
                   & (100 * F.col("x.most") >= percent * F.col("y.least")) & (100 * F.col("y.most") >= percent * F.col("x.least"))
                   & (F.least("x.left", "y.left") >= F.ceil(percent * (F.col("x.least") + F.col("y.least")) / (100 + percent) - 1e-9)))
    ends = F.col("x.block").alias("a"), F.col("y.block").alias("b")
    return same.select(*ends).unionByName(other.select(*ends).distinct())


def common_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set of ``a`` with each of ``b``."""
    every = np.concatenate([*a, *b])
    split = sum(map(len, a))
    shared = np.intersect1d(every[:split], every[split:])
    common = np.zeros((len(a), len(b)), np.float32)
    for first in range(0, len(shared), _COLUMNS):
        columns = shared[first:first + _COLUMNS]
        matrix = np.zeros((len(a) + len(b), len(columns)), np.float32)
        for i, values in enumerate([*a, *b]):
            inside = values[np.searchsorted(values, columns[0]):np.searchsorted(values, columns[-1], "right")]
            at = np.searchsorted(columns, inside)
            matrix[i, at[columns[at] == inside]] = 1
        common += matrix[:len(a)] @ matrix[len(a):].T
    return common.astype(np.int64)


def count_partners(found: LinkedSets, percent: int) -> DataFrame:
    """set_key and others: the rows whose sets differ from this one and are linked to it."""
    def compare(table: pa.Table) -> pa.Table:
        a, b, side, key, copies, family, distance = (table[c].to_numpy() for c in ("a", "b", "side", "key", "copies", "family", "distance"))
        sets = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        order = np.lexsort((side, b, a))
        cuts = np.flatnonzero(np.diff(a[order]) | np.diff(b[order])) + 1
        partners = np.zeros(len(key), np.int64)
        for rows in np.split(order, cuts):
            x, y = rows[side[rows] == 0], rows[side[rows] == 1]
            itself = not len(y)
            y = x if itself else y
            if family[x[0]] == family[y[0]] and distance[x].max() + distance[y].max() <= 1 - percent / 100 - 1e-9:
                linked = np.ones((len(x), len(y)), bool)
            else:
                common = common_shingles([sets[i] for i in x], [sets[i] for i in y])
                sizes = np.array([len(sets[i]) for i in x])[:, None] + np.array([len(sets[i]) for i in y])
                linked = 100 * common >= percent * (sizes - common)
            if itself:
                np.fill_diagonal(linked, False)
            partners[x] += linked @ copies[y]
            if not itself:
                partners[y] += copies[x] @ linked
        return pa.table({"set_key": pa.array(key), "others": pa.array(partners)})

    placed = store(_in_blocks(found, percent), "blocks")
    pairs = store(_block_pairs(found, placed, percent), "block-pairs")
    number = F.struct(F.lit(0).alias("side"), F.col("a").alias("block")), F.struct(F.lit(1).alias("side"), F.col("b").alias("block"))
    sides = pairs.select("a", "b", F.inline(F.when(F.col("a") == F.col("b"), F.array(number[0])).otherwise(F.array(*number))))
    members = placed.join(found.sets.select("key", "hashes"), "key").join(found.same.select(F.col("set_key").alias("key"), "copies"), "key")
    # Most blocks hold a few sets, so a task takes many of their pairs together.
    tasks = max(1, math.ceil(pairs.count() / _PAIRS_TOGETHER))
    return (sides.join(members, "block").withColumn("task", F.pmod(F.xxhash64("a", "b"), F.lit(tasks)))
            .select("task", "a", "b", "side", "key", "copies", "family", "distance", "hashes").groupBy("task")
            .applyInArrow(compare, "set_key long, others long").groupBy("set_key").agg(F.sum("others").alias("others")))


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, row_hash, n_shingles,
    component_id and, unless ``count_links`` is off, n_links.

    Documents link if 100 * intersection >= ``percent`` * union of their sets of ``words``-word
    shingles. component_id is the smallest doc_id that links reach, its own included. n_links is
    the number of other rows that the row links with. A null or wordless text has an empty set
    and links with nothing. Equal sets link, so repeated rows do. Other columns are ignored; an
    empty table gives an empty result.
    """
    found = find_groups(docs, words, percent)
    named = found.same.join(found.groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component_id", F.min("least_id").over(Window.partitionBy(F.coalesce("component", "set_key"))))
    columns = ["digest", "component_id"]
    if count_links:
        named = named.join(count_partners(found, percent), "set_key", "left").withColumn(
            "n_links", F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
        columns.append("n_links")
    return found.rows.join(store_in_small_batches(named.select(columns), "named-sets"), "digest", "left").select(
        "doc_id", F.col("key").alias("row_hash"), F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []))


def keep_one_of_linked(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, with all its columns, with one row of each linked group: that of its smallest
    doc_id. Rows without words stay."""
    linked = link_similar(docs, words, percent, count_links=False)
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    verdicts = linked.withColumn("kept", first | (F.col("n_shingles") == 0))
    return keep_rows(docs, verdicts)
