"""Entity resolution for people and companies that appear under more than one id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    trim,
    when,
    xxhash64,
)

from coverledger.concurrency import get_shuffle_partitions
from coverledger.functions.dates import parse_date
from coverledger.functions.identifiers import email_domain, is_valid_email
from coverledger.operators.components import connected_components
from coverledger.operators.joins import join_lookup
from coverledger.operators.similarity import find_similar_texts
from coverledger.sources.scratch import materialize
from coverledger.sources.tables import read_table

_IDS_PER_CHUNK = 200


def near_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ids that probably belong to the same person and inflate the roster.

    A pair matches on company and start date, with an edit distance of at most two between names.
    """
    return (
        find_matching_id_pairs(read_table(spark, data_dir, "employees_raw"))
        .groupBy(
            least("a", "b").alias("person_id_a"),
            greatest("a", "b").alias("person_id_b"),
        )
        .agg(F.min("distance").cast("bigint").alias("name_distance"))
    )


def find_matching_id_pairs(employees: DataFrame) -> DataFrame:
    """Return differing ids ``a`` and ``b`` with their name ``distance``, once per name match.

    Names are matched before ids are joined in, so id pairs are only generated for actual matches.
    """
    blocking_keys = ["company_ein", "start_date"]
    people = (
        employees.withColumn("start_date", parse_date("start_date"))
        .select(*blocking_keys, lower("full_name").alias("name"), "person_id")
        .dropna()
        .distinct()
    )
    people = materialize(
        join_lookup(
            people,
            _find_shared_values(people, blocking_keys),
            blocking_keys,
            "left_semi",
        )
    )
    name_counts = materialize(people.groupBy(*blocking_keys, "name").count())
    exact_matches = name_counts.filter(col("count") > 1).select(
        *blocking_keys, "name", "name", lit(0)
    )
    matches = find_similar_texts(name_counts, blocking_keys, "name").union(
        exact_matches
    )

    # Mitigate skew by hashing each name's ids into chunks and spreading chunk pairs across tasks.
    # The partition count is explicit, as Spark would otherwise size tasks by their tiny input.
    num_chunks = ceil(col("count") / _IDS_PER_CHUNK)
    chunk_index = pmod(xxhash64("person_id"), num_chunks)
    id_chunks = (
        join_lookup(people, name_counts, [*blocking_keys, "name"])
        .groupBy(*blocking_keys, "name", chunk_index)
        .agg(collect_list("person_id"))
    )
    for side in "ab":
        renamed = id_chunks.toDF(*blocking_keys, f"text_{side}", f"part_{side}", side)
        matches = join_lookup(
            matches, renamed, [*blocking_keys, f"text_{side}"], "inner"
        ).repartition(
            get_shuffle_partitions(employees.sparkSession),
            *blocking_keys,
            "text_a",
            "part_a",
            f"part_{side}",
        )
    a, b = col("a"), col("b")
    return (
        matches.withColumn("a", explode(a))
        .withColumn("b", explode(b))
        .filter(when(col("distance") == 0, a < b).otherwise(a != b))
        .select(a, b, "distance")
    )


def employee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roster rows that are transitively linked by person id or email address.

    This links rehires with a new id and people whose email changed. Each cluster is identified by
    the position of its first row, ``cluster_pos``.
    """
    normalized_email = lower(trim("email"))
    rows = read_table(spark, data_dir, "employees_raw").select(
        "file_pos",
        "person_id",
        when(is_valid_email(normalized_email), normalized_email).alias("address"),
    )
    # Collapse each person's rows into one node, and link nodes that share an email to the first
    # such node. This bounds the graph size by the row count, regardless of group size.
    person_nodes = rows.groupBy("person_id").agg(F.min("file_pos").alias("node"))
    nodes = materialize(
        join_lookup(rows, person_nodes, ["person_id"]).withColumn(
            "node", coalesce("node", "file_pos")
        )
    )
    shared_emails = (
        nodes.groupBy("address")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter(col("first") < col("last"))
    )
    edges = join_lookup(nodes, shared_emails, ["address"], "inner").select(
        "node", "first"
    )

    members = join_lookup(
        nodes, connected_components(edges.toDF("a", "b")), ["node"]
    ).select(
        "file_pos", "person_id", coalesce("component", "node").alias("cluster_pos")
    )
    cluster_sizes = members.groupBy("cluster_pos").agg(
        count("*").alias("cluster_rows"),
        count_distinct("person_id").alias("cluster_person_ids"),
    )
    return join_lookup(members.drop("person_id"), cluster_sizes, ["cluster_pos"])


def affiliated_company_groups(
    spark: SparkSession, data_dir: str, *, min_people: int = 2
) -> DataFrame:
    """Group companies whose employees use one another's email domains.

    These groups explain source EINs that conflict with the lookup. Linking two companies requires
    at least ``min_people`` people, as a single address may be a data entry error.
    """
    employees = read_table(spark, data_dir, "employees_raw").select(
        "person_id",
        col("company_ein").alias("a"),
        email_domain("email").alias("domain"),
    )
    domain_owners = read_table(spark, data_dir, "company_lookup").toDF("domain", "b")
    edges = (
        join_lookup(employees, domain_owners, ["domain"], "inner")
        .filter(col("a") != col("b"))
        .groupBy("a", "b")
        .agg(count_distinct("person_id").alias("people"))
        .filter(col("people") >= min_people)
    )
    members = connected_components(edges).toDF("company_ein", "group_ein")
    group_sizes = members.groupBy("group_ein").agg(count("*").alias("group_size"))
    return join_lookup(members, group_sizes, ["group_ein"])


def _find_shared_values(people: DataFrame, columns: list[str]) -> DataFrame:
    """Return the value combinations of ``columns`` shared by more than one person id."""
    has_multiple_ids = (F.min("person_id") < F.max("person_id")).alias("several")
    return (
        people.groupBy(*columns).agg(has_multiple_ids).filter("several").drop("several")
    )
