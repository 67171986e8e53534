"""Exact Jaccard similarity self-join on word shingles, and its connected components.

Candidates are generated by partitioning the shingle universe, as described in :mod:`segments`.

1. Deduplicate identical sets, then prune any set with more unique segments than a match could
   differ by. This prunes most documents. Only the rest get one-deletion neighbourhoods.
2. Allocate each remaining set's probe steps to the segments with the shortest inverted lists.
3. Verify each set against one anchor, a central set that it shares segments with. This joins a
   cluster of near-duplicates (the ``crowd`` column) in linear time, and two sets linked to the same
   anchor are never compared.
4. Send two blocks of sets to the same task whenever one probes a key that the other contains. The
   task looks up the probes, verifies every candidate not yet connected, and returns only new links.

Candidate pairs are never materialized, each task holds only a few blocks, and no link that would
change a component is missed. Shingles are compared as 64-bit hashes.

Counting links per document skips step 3 and verifies every candidate. It does not materialize pairs
either, but its cost is quadratic in the size of a cluster of distinct near-duplicates.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from coverledger.concurrency import repartition_if_small
from coverledger.llm.arrays import SLICE_BYTES
from coverledger.llm.documents import document_key, unique_column_name, sanitized_text
from coverledger.llm.jaccard_tasks import ShingleSetTasks, allocate_steps
from coverledger.operators.components import connected_components
from coverledger.operators.joins import join_lookup
from coverledger.session import session_settings
from coverledger.sources.scratch import materialize

_SET_KEY_COLUMNS = ["n_shingles", "fingerprint"]
# Fixed weight added to each set's shingle count, so that a block of tiny sets is also bounded.
_SET_OVERHEAD = 64
_BITMAP_WORDS = 1 << 20
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle set holds the distinct sequences of ``width`` words, with A-Z lowercased. A shorter
    text is a single shingle. Null texts and texts without words have no shingles and are never
    linked. Texts are never truncated. ``block_shingles`` bounds task memory and does not affect
    results.
    """

    def __init__(
        self, percent: int = 80, width: int = 5, block_shingles: int = 200_000
    ):
        if not 50 <= percent <= 100 or width < 1:
            raise ValueError("percent must be from 50 to 100, and width positive")
        self._tasks = ShingleSetTasks(percent, width)
        self._block_shingles = block_shingles

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

        ``component_id`` is the smallest id in the row's connected component. Links depend only on
        the text, so ids may be null or duplicated. Other columns are ignored.
        """
        return self._grouped(docs).select(
            "key.doc_id",
            "n_shingles",
            col("first.doc_id").alias("component_id"),
            "component_size",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, with all its columns.

        Null ids sort last, ties are broken by text hash, and duplicate rows are kept once.
        """
        key_col = unique_column_name(docs, "key")
        canonical_keys = (
            self._grouped(docs)
            .filter(col("key") == col("first"))
            .select("key")
            .toDF(key_col)
        )
        keyed_docs = docs.withColumn(key_col, document_key())
        return (
            keyed_docs.join(canonical_keys, key_col, "left_semi")
            .dropDuplicates([key_col])
            .drop(key_col)
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``n_links`` (number of linked rows) for each row.

        Only direct links are counted. Exact copies and duplicate rows count, but the row itself
        does not. Ids may be null or duplicated, and other columns are ignored.
        """
        members, sets = self._members_and_sets(docs)
        copy_counts = materialize(
            members.groupBy(*_SET_KEY_COLUMNS).agg(count("*").alias("copies"))
        )
        unlinked_sets = (
            self._planned(sets)
            .withColumn("crowd", bitwise_not("anchor"))
            .drop("anchor")
        )
        clustered_sets = _materialize_stage(
            unlinked_sets.join(copy_counts, _SET_KEY_COLUMNS)
        )
        tasks = self._tasks
        neighbour_counts = _materialize_stage(
            self._in_meetings(clustered_sets, "copies")
            .applyInArrow(
                lambda table: tasks.count_links(table), "node bigint, near bigint"
            )
            .groupBy("node")
            .agg(F.sum("near").alias("near"))
            .join(sets.select("node", *_SET_KEY_COLUMNS), "node")
        )
        n_matches = col("copies") - 1 + coalesce("near", lit(0))
        n_links = when(col("n_shingles") > 0, n_matches).otherwise(0).alias("n_links")
        set_counts = materialize(
            copy_counts.join(neighbour_counts, _SET_KEY_COLUMNS, "left").select(
                *_SET_KEY_COLUMNS, n_links
            )
        )
        return join_lookup(members, set_counts, _SET_KEY_COLUMNS).select(
            "key.doc_id", "n_shingles", "n_links"
        )

    def _members_and_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the row-to-set mapping and the candidate sets that may have a match."""
        texts = repartition_if_small(
            docs.select(document_key().alias("key"), sanitized_text().alias("text"))
        )
        members = _materialize_stage(
            _map_texts(texts, self._tasks.identify, "n_bands bigint")
        )
        return members, self._open_sets(texts, members)

    def _grouped(self, docs: DataFrame) -> DataFrame:
        members, sets = self._members_and_sets(docs)
        components = connected_components(self._links(sets))
        set_components = (
            sets.select("node", *_SET_KEY_COLUMNS).join(components, "node").drop("node")
        )

        # Group by component, falling back to the set key, plus the row key if the set is empty.
        is_isolated = col("component").isNull()
        group_key = struct(
            "component",
            when(is_isolated, struct(*_SET_KEY_COLUMNS)).alias("set"),
            when(col("n_shingles") == 0, col("key")).alias("row"),
        )
        labelled_docs = join_lookup(members, set_components, _SET_KEY_COLUMNS).select(
            "key", "n_shingles", group_key.alias("group")
        )
        canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
        group_stats = labelled_docs.groupBy("group").agg(
            canonical_key.alias("first"), count("*").alias("component_size")
        )
        return join_lookup(labelled_docs, group_stats, ["group"])

    def _open_sets(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return the distinct sets that may have a match, with ``shingles`` and a ``node`` id.

        Sets with fewer unique segments get lower ids, so they are chosen as anchors.
        """
        band_columns = [*_SET_KEY_COLUMNS, "band", "reach"]
        schema = "band bigint, reach bigint, signatures array<bigint>"
        unique_segment_counts = (
            _map_texts(texts.select("text"), self._tasks.sign, schema)
            .select(*band_columns, explode("signatures").alias("signature"))
            .groupBy("signature")
            .agg(
                *[F.min(name).alias(name) for name in band_columns],
                F.max("fingerprint").alias("other"),
            )
            .filter(col("fingerprint") == col("other"))
            .groupBy(*band_columns)
            .count()
            .groupBy(*_SET_KEY_COLUMNS)
            .agg(
                count_if(col("count") > col("reach")).alias("finished_bands"),
                F.max("count").alias("n_own"),
            )
        )
        candidate_keys = _materialize_stage(
            members.groupBy(*_SET_KEY_COLUMNS, "n_bands")
            .agg(F.min("key").alias("key"))
            .join(unique_segment_counts, _SET_KEY_COLUMNS, "left")
            .fillna(0, ["finished_bands", "n_own"])
            .filter(col("finished_bands") < col("n_bands"))
            .select("key", "n_own")
        )
        uniqueness_score = least(ceil(256 * col("n_own") / col("n_shingles")), lit(127))
        node_id = shiftleft(uniqueness_score, 56) + monotonically_increasing_id()
        prefiltered_texts = _bloom_prefilter(texts, candidate_keys)
        candidate_texts = join_lookup(
            prefiltered_texts, candidate_keys, ["key"], "inner"
        ).drop("key")
        sets = _map_texts(
            candidate_texts, self._tasks.shingle, "shingles array<bigint>"
        )
        sets_with_ids = sets.dropDuplicates(_SET_KEY_COLUMNS).select(
            node_id.alias("node"), *_SET_KEY_COLUMNS, "shingles"
        )
        return _materialize_stage(sets_with_ids)

    def _links(self, sets: DataFrame) -> DataFrame:
        """Return enough verified edges (``a``, ``b``) to connect all similar nodes."""
        anchors = sets.select(
            col("node").alias("anchor"), col("shingles").alias("theirs")
        )
        planned_sets = self._planned(sets)
        tasks = self._tasks
        intersection_size = size(array_intersect("shingles", "theirs")).cast("bigint")
        is_linked = (col("anchor") == col("node")) | tasks.is_similar(
            intersection_size, col("n_shingles"), size("theirs")
        )
        # Each anchor has two clusters: the sets linked to it, and those that failed verification.
        cluster_id = (
            when(is_linked, col("anchor"))
            .otherwise(bitwise_not("anchor"))
            .alias("crowd")
        )
        anchored_sets = join_lookup(planned_sets, anchors, ["anchor"])
        clustered_sets = _materialize_stage(
            anchored_sets.select("node", "n_shingles", "shingles", "probes", cluster_id)
        )
        anchor_edges = (
            clustered_sets.filter(col("crowd") >= 0)
            .select("node", "crowd")
            .toDF("a", "b")
        )
        cross_cluster_edges = self._in_meetings(clustered_sets).applyInArrow(
            lambda table: tasks.verify(table), "a bigint, b bigint"
        )
        return anchor_edges.union(cross_cluster_edges)

    def _planned(self, sets: DataFrame) -> DataFrame:
        """Add ``probes`` and ``anchor`` columns. A set that shares no key is its own anchor."""
        return (
            sets.join(_materialize_stage(self._allocate(sets)), "node", "left")
            .withColumn("anchor", coalesce("anchor", "node"))
            .withColumn("probes", coalesce("probes", array()))
        )

    def _allocate(self, sets: DataFrame) -> DataFrame:
        """Choose the ``probes`` and ``anchor`` of each ``node`` that shares a key with another.

        A step's cost is the total length of the inverted lists it reads. Each set skips as many of
        its most expensive steps as its slack allows. Steps with no matches are free and need no row.
        """
        sets = sets.select("node", "shingles")
        key_stats = (
            sets.mapInArrow(self._tasks.index, "node bigint, key bigint")
            .groupBy("key")
            .agg(count("*").alias("length"), F.min("node").alias("leader"))
        )
        probe_columns = (
            "node",
            "band",
            "slack",
            "segment",
            "step",
            "own_entries",
            "key",
        )
        probes = sets.mapInArrow(
            self._tasks.probe, ", ".join(f"{name} bigint" for name in probe_columns)
        )
        cost = col("length") - col("own_entries")
        return (
            join_lookup(probes, key_stats, ["key"], "inner")
            .filter(cost > 0)
            .select(
                "node",
                "band",
                "slack",
                "segment",
                "step",
                "key",
                "leader",
                cost.alias("cost"),
            )
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(
                allocate_steps, "node bigint, probes array<bigint>, anchor bigint"
            )
        )

    def _in_meetings(
        self, clustered_sets: DataFrame, *extra_columns: str
    ) -> GroupedData:
        """Split the sets into blocks and group them by the tasks that compare those blocks."""
        total_weight = F.sum(col("n_shingles") + _SET_OVERHEAD)
        n_parts = ceil(total_weight / self._block_shingles)
        cluster_stats = clustered_sets.groupBy("crowd").agg(
            n_parts.alias("parts"), (total_weight / n_parts).alias("weight")
        )
        blocked_sets = join_lookup(clustered_sets, cluster_stats, ["crowd"]).withColumn(
            "part", pmod(xxhash64("node"), "parts")
        )
        block_members = blocked_sets.select(
            _block().alias("block"),
            "node",
            "crowd",
            "shingles",
            "probes",
            *extra_columns,
        )
        return (
            join_lookup(block_members, self._meetings(blocked_sets), ["block"], "inner")
            .drop("block")
            .groupBy("host", "turn")
        )

    def _meetings(self, blocked_sets: DataFrame) -> DataFrame:
        """Assign each ``block`` to comparison tasks, identified by ``host`` block and ``turn``.

        In each pair of blocks to compare, the larger is the host and the smaller is the guest.
        Guests are batched into turns of about one full block each, so a large block is not
        replicated once per small block.
        """
        probe_key = explode("probes").alias("key")
        block_probes = blocked_sets.select(
            _block().alias("asking"), probe_key
        ).distinct()
        # Each bit represents every 64th part, so a cluster of any size has one row per key.
        part_bit = _bit_mask(col("part"))
        cluster_columns = ["crowd", "weight", "parts"]
        parts_bitmap = bit_or("holders").alias("holders")
        cluster_index = (
            blocked_sets.select(*cluster_columns, part_bit.alias("holders"), "shingles")
            .mapInArrow(
                self._tasks.index,
                "crowd long, weight double, parts long, holders long, key long",
            )
            .groupBy("key", *cluster_columns)
            .agg(parts_bitmap)
        )
        block_pairs = (
            join_lookup(cluster_index, block_probes, ["key"], "inner")
            .filter((col("crowd") != col("asking.crowd")) | (col("crowd") < 0))
            .groupBy("asking", *cluster_columns)
            .agg(parts_bitmap)
            .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
            .filter(col("holders").bitwiseAND(part_bit) != 0)
            .select(greatest("asking", _block()), least("asking", _block()))
            .toDF("host", "guest")
            .distinct()
        )
        cumulative_weight = F.sum("guest.weight").over(
            Window.partitionBy("host").orderBy("guest")
        )
        return _materialize_stage(
            block_pairs.withColumn(
                "turn", floor(cumulative_weight / self._block_shingles)
            )
            .select(
                "host",
                "turn",
                posexplode(array("host", "guest")).alias("role", "block"),
            )
            .groupBy("host", "turn", "block")
            .agg(
                (F.min("role") == 0).alias("is_host"),
                (F.max("role") == 1).alias("is_guest"),
            )
        )


def _materialize_stage(df: DataFrame) -> DataFrame:
    """Materialize a large stage and release its shuffle files.

    Arrow batches are capped at the size a task processes at once. They are stored off-heap in both
    the executor and the Python worker, and neither releases that memory promptly.
    """
    with session_settings(df.sparkSession, _SMALL_BATCH_CONF):
        return materialize(df, release_shuffles=True)


def _map_texts(texts: DataFrame, task, extra_schema: str) -> DataFrame:
    """Run an Arrow task that replaces ``text`` with the set key columns and ``extra_schema``."""
    passthrough_schema = texts.drop("text").schema.toDDL()
    schema_parts = filter(
        None,
        [passthrough_schema, "n_shingles bigint, fingerprint bigint", extra_schema],
    )
    return texts.mapInArrow(task, ", ".join(schema_parts))


def _bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, to avoid shuffling the rest.

    The broadcast bitmap has at most ``_BITMAP_WORDS`` rows, regardless of the number of keys.
    """
    word_index = pmod(shiftright(xxhash64("key"), 6), lit(_BITMAP_WORDS))
    bit = _bit_mask(xxhash64("key"))
    bitmap = keys_df.groupBy(word_index.alias("word")).agg(bit_or(bit).alias("bits"))
    is_bit_set = (word_index == col("word")) & (col("bits").bitwiseAND(bit) != 0)
    return df.join(broadcast(bitmap), is_bit_set, "left_semi")


def _bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only bit ``value`` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("bigint"), pmod(value, lit(64)))


def _block() -> Column:
    """Return the key of a block, which is one part of a cluster. Keys sort by weight first."""
    return struct("weight", "crowd", "part")
