"""Groups of documents whose sets of word n-grams have a high Jaccard similarity.

The document by n-gram incidence matrix is cut into column blocks, as many as a linked pair can have
differing n-grams, and one more; so linked documents agree in a whole block. Documents that share a block
are multiplied, first as short rows of bits that bound their overlap from above: pairs below the bound that
follows from their sizes are discarded. For the others, overlaps are counted n-gram by n-gram. Each document
first meets the most central one of each block, then those of other groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chartlake.llm.rows import wrapped
from chartlake.llm.tables import documents, stored
from chartlake.llm.windows import keyed_texts, word_symbols

N_WORDS = 4
PERCENT = 85
#: Below this size, single n-grams stand for blocks, as blocks would often be empty.
SMALL = 100
#: An n-gram of small sets is frequent if it makes up more than one in so many of all their members; so no
#: more than this can be frequent.
MOST_FREQUENT = 100_000
#: Logarithm of the greatest length of a set's parity bits. Longer ones would part large sets more sharply.
MOST_BITS = 15
#: Sets of one key that are compared at a time with as many others.
PART = 512
_BATCH_TEXT = 4 << 20
_U = np.uint64


def shingle_sets(texts: Sequence[bytes], n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of each text in ascending order, laid end to end, and their numbers.

    Letters A-Z count as a-z. A text with fewer words has them all as its one n-gram."""
    _, _, words, counts = word_symbols([t.lower() for t in texts])
    base, ends = np.cumsum(counts) - counts, np.cumsum(counts)
    padded = np.concatenate([words, np.zeros(n_words, _U)])
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words))
    grams = np.full(len(words), 7, _U)
    for k in range(n_words):
        following = np.where(place + k < ends[text], padded[k:k + len(words)], _U(0))
        grams = (grams ^ grams >> _U(29)) * _U(0xBF58476D1CE4E5B9) + following * _U(0x94D049BB133111EB)
    grams ^= grams >> _U(32)
    whole = (place + n_words <= ends[text]) | (place == base[text])
    grams, text = grams[whole], text[whole]
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])]) if len(grams) else np.zeros(0, bool)
    return grams[new], np.bincount(text[new], minlength=len(counts))


def block_keys(grams: np.ndarray, sizes: np.ndarray, percent: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two linked sets share at least one, and the number of the set of each. ``frequent`` are
    n-grams, in ascending order, that small sets use last."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    n = sizes[owner]
    # Of sets in one order, linked ones share one of their first n - ceil(percent * n) + 1 members.
    small = np.flatnonzero(n * percent < SMALL * 100)
    late = np.isin(grams[small], frequent)
    first = place[small] <= (n - -(-n * percent // 100))[small]
    by_rarity = small[np.lexsort((grams[small], late, owner[small]))][first]
    keys, owners = [grams[by_rarity]], [owner[by_rarity]]
    # Linked sets are in the same class of sizes or in neighbouring ones, so each uses two divisions.
    ratio = percent / 100
    level = np.floor(np.log(np.maximum(sizes, 1)) / -np.log(ratio) + 1e-9).astype(np.int64)
    big = sizes[owner] >= SMALL
    g, o = grams[big], owner[big]
    for up in (0, 1):
        largest = ratio ** -(level + up + 1.0)
        blocks = ((1 - ratio) / (1 + ratio) * 2 * largest + 2).astype(np.int64)
        block = ((g >> _U(20)) % blocks[o].astype(_U)).astype(np.int64)
        first = np.cumsum(blocks) - blocks
        at = first[o] + block
        order = np.argsort(at, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(at[order]) != 0])) if len(at) else order
        if len(starts):
            mixed = (g ^ g >> _U(31)) * _U(0xD6E8FEB86659FD93)
            total = np.add.reduceat(mixed[order], starts)
            head = order[starts]
            keys.append((total ^ total >> _U(30)) + block[head].astype(_U) * _U(0x9E3779B97F4A7C15) + (level[o[head]] + up).astype(_U))
            owners.append(o[head])
    return np.concatenate(keys), np.concatenate(owners)


def _nodes(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each set, from all of its members."""
    mixed = np.concatenate([[_U(0)], np.cumsum((grams ^ grams >> _U(33)) * _U(0xFF51AFD7ED558CCD))])
    ends = np.cumsum(sizes)
    return (mixed[ends] - mixed[ends - sizes]).view(np.int64)


def parity_bits(grams: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """A bit string for each set: every member flips the bit that its hash names.

    Two of them differ in no more bits than there are members that only one of the sets has."""
    lengths = 1 << np.clip(np.ceil(np.log2(2 * np.maximum(sizes, 1))), 6, MOST_BITS).astype(np.int64)
    ends = np.cumsum(lengths)
    at = np.repeat(ends - lengths, sizes) + ((grams >> _U(24)).view(np.int64) & np.repeat(lengths - 1, sizes))
    bits = np.packbits(np.bincount(at, minlength=int(lengths.sum())) & 1, bitorder="little").tobytes()
    return [bits[(e - n) // 8:e // 8] for e, n in zip(ends.tolist(), lengths.tolist())]


def _differing(a: bytes, b: bytes) -> int:
    """Bits in which two parity strings differ; the longer one is folded to the other's length."""
    if len(a) > len(b):
        a, b = b, a
    x, n = int.from_bytes(b, "little"), 8 * len(b)
    while n > 8 * len(a):
        n >>= 1
        x = x >> n ^ x & (1 << n) - 1
    return (x ^ int.from_bytes(a, "little")).bit_count()


def _folded(bits: Sequence[bytes], length: int) -> np.ndarray:
    """Parity bits as rows of ``length`` zeros and ones; longer ones are folded."""
    rows = np.zeros((len(bits), length), np.float32)
    for row, own in zip(rows, bits):
        own = np.unpackbits(np.frombuffer(own, np.uint8), bitorder="little").reshape(-1, length)
        row[:] = np.bitwise_xor.reduce(own, axis=0)
    return rows


def possible_links(left: Sequence[bytes], m: np.ndarray, right: Sequence[bytes], n: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of ``left`` and ``right``, given as parity bits and sizes of the sets, may be linked.

    A product of the two matrices counts common bits; pairs that differ in more bits than their sizes allow drop out."""
    able = np.zeros((len(left), len(right)), bool)
    lengths_left, lengths_right = (np.fromiter((8 * len(x) for x in side), np.int64, len(side)) for side in (left, right))
    for length in np.unique(np.concatenate([lengths_left, lengths_right])).tolist():
        for exact, longer in ((lengths_left == length, lengths_right >= length), (lengths_left > length, lengths_right == length)):
            i, j = np.flatnonzero(exact), np.flatnonzero(longer)
            if len(i) and len(j):
                x, y = _folded([left[k] for k in i], length), _folded([right[k] for k in j], length)
                differ = x.sum(1)[:, None] + y.sum(1) - 2 * (x @ y.T)
                able[np.ix_(i, j)] = differ * (100 + percent) <= (m[i][:, None] + n[j]) * (100 - percent)
    return able & (100 * np.minimum(m[:, None], n) >= percent * np.maximum(m[:, None], n))


def _describe(docs: DataFrame, n_words: int) -> DataFrame:
    """row, doc_id, n_shingles, node (a number that only documents with equal sets share), the parity bits, and
    the members of small sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in _chunks(batches):
            grams, sizes = shingle_sets(data, n_words)
            nodes, ends = _nodes(grams, sizes), np.cumsum(sizes)
            members = [grams[e - n:e].view(np.int64) if n < SMALL else None for e, n in zip(ends, sizes)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(sizes), pa.array(nodes), pa.array(parity_bits(grams, sizes), pa.binary()),
                                              pa.array(members, pa.list_(pa.int64()))], ["row", "doc_id", "n_shingles", "node", "bits", "members"])

    return docs.mapInArrow(run, "row long, doc_id long, n_shingles long, node long, bits binary, members array<long>")


def _chunks(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Batches in pieces of a few megabytes of text, with the texts of ``columns`` as bytes."""
    columns = columns or ("data",)
    for batch in batches:
        size = np.cumsum(sum(pc.binary_length(batch.column(c)).to_numpy().astype(np.int64) for c in columns)) // _BATCH_TEXT
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                piece = batch.slice(a, b - a)
                yield (piece, *(piece.column(c).to_pylist() for c in columns))


def _shared_keys(texts: DataFrame, n_words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """key, node, n (size of its set) and met (sets that have the key) wherever two or more different sets have a key."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data in _chunks(batches):
            grams, sizes = shingle_sets(data, n_words)
            nodes = _nodes(grams, sizes)
            keys, owners = block_keys(grams, sizes, percent, frequent)
            # Copies within the piece are sent once.
            first = np.zeros(len(nodes), bool)
            first[np.unique(nodes, return_index=True)[1]] = True
            keys, owners = keys[first[owners]], owners[first[owners]]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(nodes[owners]), pa.array(sizes[owners].astype(np.int32))], ["key", "node", "n"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[b.column(c).to_numpy() for c in ("key", "node", "n")] for b in batches]
        if held:
            keys, nodes, n = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((nodes, keys))
            keys, nodes, n = keys[order], nodes[order], n[order]
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
            keys, nodes, n = keys[new], nodes[new], n[new]
            _, of, times = np.unique(keys, return_inverse=True, return_counts=True)
            met = times[of]
            yield pa.RecordBatch.from_arrays([pa.array(x[met > 1]) for x in (keys, nodes, n, met)], ["key", "node", "n", "met"])

    return texts.mapInArrow(cut, "key long, node long, n int").repartition("key").mapInArrow(shared, "key long, node long, n int, met long")


def _able(pairs: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that do not differ in too many bits."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right, sizes = (batch.column(c).to_pylist() for c in ("left", "right", "sizes"))
            can = [_differing(x, y) * (100 + percent) <= n * (100 - percent) for x, y, n in zip(left, right, sizes)]
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(can, pa.bool_())) for c in ("a", "b")], ["a", "b"])

    a, b = (bits.select(F.col("node").alias(c), F.col("bits").alias(side), F.col("size").alias(size)) for c, side, size in (("a", "left", "m"), ("b", "right", "n")))
    both = pairs.join(b, "b").join(a, "a").select("a", "b", "left", "right", (F.col("m") + F.col("n")).alias("sizes"))
    return both.mapInArrow(near, "a long, b long")


def _apart(grouped: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different groups that share a key and may be linked.

    ``grouped`` has key, node, met and component. The sets of a key are cut into parts of about ``PART``;
    every two parts are multiplied in a block of their own, so no task holds all sets of a frequent key."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches, ("key", "low", "high")):
            node, size, group, part, low, high = (block.column(c).to_numpy() for c in ("node", "size", "component", "part", "low", "high"))
            texts = block.column("bits").to_pylist()
            i, j = np.flatnonzero(part == low[0]), np.flatnonzero(part == high[0])
            able = possible_links([texts[k] for k in i], size[i], [texts[k] for k in j], size[j], percent)
            x, y = np.nonzero(able & (group[i][:, None] != group[j]))
            a, b = node[i][x], node[j][y]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    mixed = grouped.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last"), F.bit_xor(F.xxhash64("node")).alias("sets"))
    # Similar documents share many keys; one of those with the same sets is enough.
    mixed = mixed.where("first != last").groupBy("sets").agg(F.min("key").alias("key")).select("key")
    parts = F.ceil(F.col("met") / PART)
    rows = grouped.join(mixed, "key").withColumn("part", F.pmod("node", parts)).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.select("key", "node", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    blocks = rows.join(bits, "node").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return blocks.mapInArrow(multiply, "a long, b long").distinct()


def _runs(batches: Iterator[pa.RecordBatch], by: Sequence[str]) -> Iterator[pa.Table]:
    """Stretches of rows with equal values of ``by``, each whole even where it runs over several batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held else table
        new = np.zeros(max(len(table) - 1, 0), bool)
        for c in by:
            new |= np.diff(table.column(c).to_numpy()) != 0
        cuts = [0, *(np.flatnonzero(new) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield table.slice(a, b - a)
        held = table.slice(cuts[-1])
    if held:
        yield held


def _links(pairs: DataFrame, described: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose overlap reaches the bound of their sizes."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left, right in _chunks(batches, "left", "right"):
            (g, m), (h, n) = shingle_sets(left, n_words), shingle_sets(right, n_words)
            # One row per pair, one column per n-gram: an entry of both sides adds to the pair's overlap.
            pair = np.concatenate([np.repeat(np.arange(len(m)), m), np.repeat(np.arange(len(n)), n)])
            column = np.concatenate([g, h])
            order = np.lexsort((column, pair))
            pair, column = pair[order], column[order]
            overlap = np.bincount(pair[1:][(column[1:] == column[:-1]) & (pair[1:] == pair[:-1])], minlength=len(m))
            linked = pa.array(100 * overlap >= percent * (m + n - overlap))
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(linked) for c in ("a", "b")], ["a", "b"])

    # One text stands for all with an equal set.
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    rows = stored(described.join(nodes, "node").groupBy("node").agg(F.min("row").alias("row")), "similar-rows")
    sets = stored(rows.join(texts, "row").select("node", "data").dropDuplicates(["node"]), "similar-sets")
    of = lambda c, side: sets.select(F.col("node").alias(c), F.col("data").alias(side))
    return pairs.join(of("b", "right"), "b").join(of("a", "left"), "a").select("a", "b", "left", "right").mapInArrow(multiply, "a long, b long")


def _alike(m: str, n: str, percent: int) -> Column:
    """Whether sets of these sizes can reach the similarity at all."""
    return 100 * F.least(m, n) >= percent * F.greatest(m, n)


def connect(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of all nodes in ``links`` (a, b).

    Every round ties each node's neighbours to the smallest of them, first the larger ones, then the smaller;
    rounds grow with the logarithm of the longest path."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        smaller = joined.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.where("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = now


def _components(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """row, doc_id, n_shingles and component (equal within a group, null for an empty set) of each row."""
    texts = keyed_texts(docs)
    described = stored(_describe(texts, n_words), "similar-described")
    total = described.agg(F.sum(F.size("members"))).first()[0] or 0
    members = described.select(F.explode("members").alias("gram")).groupBy("gram").count()
    frequent = members.where(F.col("count") * MOST_FREQUENT > total).where("count > 2").select("gram").collect()
    frequent = np.sort(np.array([r["gram"] for r in frequent], np.int64).view(_U))
    keys = stored(_shared_keys(texts, n_words, percent, frequent), "similar-keys")

    # An original meets more sets than its altered copies do, and is like all of them: the best one to compare with.
    central = keys.groupBy("node").agg(F.sum("met").alias("central"))
    pivots = keys.join(central, "node").groupBy("key").agg(F.max_by(F.struct("node", "n"), F.struct("central", "node")).alias("pivot"))
    near = keys.join(pivots, "key").where((F.col("pivot.node") != F.col("node")) & _alike("n", "pivot.n", percent))
    near = near.select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).distinct()
    bits = described.join(keys.select("node").distinct(), "node").groupBy("node").agg(F.first("bits").alias("bits"), F.first("n_shingles").alias("size"))
    bits = stored(bits, "similar-bits")
    near = stored(_able(near, bits, percent), "similar-near")
    links = stored(_links(near, described, texts, n_words, percent), "similar-links")
    groups = stored(connect(links), "similar-groups")

    # A key's documents are mostly in one group by now; those in different groups are all compared.
    grouped = keys.join(groups, "node", "left").select("key", "node", "met", F.coalesce("component", "node").alias("component"))
    rest = stored(_apart(stored(grouped, "similar-grouped"), bits, percent), "similar-rest")
    more = stored(_links(rest, described, texts, n_words, percent), "similar-links")
    if not more.isEmpty():
        groups = stored(connect(links.unionByName(more)), "similar-groups")

    found = described.join(groups, "node", "left").select("row", "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("component"))
    return stored(found, "similar-found")


def group_similar_documents(docs: DataFrame, n_words: int = N_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others.

    ``docs`` has doc_id and text; other columns are ignored. Documents are linked when 100 * intersection >=
    ``percent`` * union of their sets of distinct ``n_words``-grams. Returns doc_id, n_shingles and
    component_id, the smallest doc_id of the group. Null, empty and blank texts have an empty set and stay
    alone; so does a null id unless its text has links. Repeated rows are in one group."""
    found = _components(docs, n_words, percent)
    names = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(names, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar_documents(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, the one with the smallest doc_id, with all its columns. A null id comes last.
    Null, empty and blank texts all stay."""
    found = _components(docs, n_words, percent).where("component is not null")
    kept = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))["row"].alias("kept"))
    marked = found.join(kept, "component")
    extra = stored(marked.where("row != kept").select("row").distinct(), "similar-extra")
    repeated = stored(marked.where("row = kept").groupBy("row").count().where("count > 1").select("row"), "similar-repeated")
    rows = wrapped(docs, row=F.xxhash64("doc_id", "text")).join(extra, "row", "left_anti")
    if not repeated.isEmpty():
        rows = rows.join(repeated, "row", "left_anti").unionByName(rows.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return rows.select("document.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all stored documents."""
    return group_similar_documents(documents(spark, root))
