"""Structural checks on the feeds: malformed lines, event schema validation and JSON key drift."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    map_contains_key,
    map_keys,
    stack,
    struct,
    transform,
    when,
)

from duebook.functions.json_text import (
    KIND_PATTERNS,
    PLAIN_MEMBER,
    infer_json_type,
    nested_members,
    object_members,
    skeleton,
)
from duebook.operators.sizing import repartition_small_input
from duebook.plans.book import open_book
from duebook.sources.files import parse_loan_lines, parse_payment_lines
from duebook.sources.layout import Warehouse
from duebook.sources.schemas import JSON_COLUMNS, read_source
from duebook.storage import materialize


@dataclass(frozen=True)
class Field:
    """The allowed JSON types for a field. An optional field may also be absent or null."""

    kinds: tuple[str, ...]
    required: bool = False


# The documented payment event schema. Parents must be listed before their nested fields.
PAYMENT_EVENT_SCHEMA = {
    "payment_id": Field(("string",), required=True),
    "loan_id": Field(("string",), required=True),
    "amount": Field(("number", "string"), required=True),
    "timestamp": Field(("string",), required=True),
    "payment_method": Field(("object",), required=True),
    "payment_method.type": Field(("string",), required=True),
    "payment_method.details": Field(("object",)),
    "payment_method.details.last_four": Field(("string",)),
    "payment_method.details.bank": Field(("string",)),
    "metadata": Field(("object",)),
    "metadata.source": Field(("string",)),
    "metadata.user_agent": Field(("string",)),
}

# Number of nesting levels to expand per Spark job before checking whether more remain.
LEVELS_PER_PASS = 3


def _build_schema_pattern(schema: dict[str, Field], path: str = "") -> str:
    """Build a regex for the object at ``path``, with correctly typed fields in schema order.

    A match guarantees there are no violations. Text that does not match may still be valid.
    """
    child_paths = {
        name.rpartition(".")[2]: name
        for name in schema
        if name.rpartition(".")[0] == path
    }
    member_patterns = []
    for key, name in child_paths.items():
        field = schema[name]
        value_patterns = [
            KIND_PATTERNS.get(json_type) or _build_schema_pattern(schema, name)
            for json_type in field.kinds
        ]
        prefix = rf'"{re.escape(key)}": ?(?:{"|".join(value_patterns)}'
        member_patterns.append(
            rf"{prefix})(?:, ?)?" if field.required else rf"(?:{prefix}|null)(?:, ?)?)?"
        )
    known_keys = "|".join(map(re.escape, child_paths))
    return rf'\{{{"".join(member_patterns)}(?:(?!"(?:{known_keys})"){PLAIN_MEMBER}(?:, ?)?)*+\}}'


def find_schema_violations(
    lines: DataFrame, schema: dict[str, Field] = PAYMENT_EVENT_SCHEMA
) -> DataFrame:
    """Return one row per well-formed line and field violating ``schema``, with the ``found`` type.

    A nested field is validated only if its parent is an object. Unknown keys are allowed. Only the
    few lines that fail the regex pre-check are parsed.
    """

    def get_members_column(path: str) -> str:
        return f"members_{path.replace('.', '_')}"

    text = col("line_text")
    unmatched_lines = lines.where(~text.rlike(rf"\A{_build_schema_pattern(schema)}\z"))
    events = unmatched_lines.withColumn(
        get_members_column(""), object_members(skeleton(text))
    )
    stack_args = []
    for path, field in schema.items():
        parent_path, _, key = path.rpartition(".")
        parent = col(get_members_column(parent_path))
        if "object" in field.kinds:
            events = events.withColumn(
                get_members_column(path), nested_members(parent[key])
            )
        is_present = map_contains_key(parent, key)
        actual_type = when(is_present, infer_json_type(parent[key])).when(
            ~is_present, "absent"
        )
        allowed_types = (
            field.kinds if field.required else (*field.kinds, "absent", "null")
        )
        stack_args += [lit(path), actual_type, lit(list(allowed_types))]
    stacked_fields = stack(lit(len(schema)), *stack_args).alias(
        "field_path", "found", "allowed"
    )
    return (
        events.select("line_no", "line_text", stacked_fields)
        .where("NOT array_contains(allowed, found)")
        .select("line_no", "field_path", "found", "line_text")
    )


def _expand_objects(nodes: DataFrame, dotted_keys: bool) -> DataFrame:
    """Expand one nesting level, adding a child node per distinct key in each node's ``members``."""
    members = col("members")

    def build_child_node(key: Column) -> Column:
        return struct(
            concat_ws(".", "key_path", key).alias("key_path"),
            infer_json_type(members[key]).alias("value_kind"),
            nested_members(members[key]).alias("members"),
        )

    parent_node = struct("key_path", "value_kind", lit(None).alias("members"))
    keys = array_distinct(map_keys(members))
    if not dotted_keys:
        keys = F.filter(keys, lambda key: ~key.contains("."))
    children = coalesce(transform(keys, build_child_node), array())
    return nodes.select("shape", "seen", inline(concat(array(parent_node), children)))


def build_key_inventory(raw_payments: DataFrame, dotted_keys: bool = True) -> DataFrame:
    """List every key path and value type in the nested JSON, with first-seen and last-seen times.

    Rows are pre-aggregated by JSON skeleton, so only a feed's few distinct skeletons are parsed.
    If ``dotted_keys`` is false, keys containing a dot are excluded along with their descendants.
    """
    documents = raw_payments.unpivot("received_at", list(JSON_COLUMNS), "root", "text")
    stats_sql = "struct(count(*) AS n, min(received_at) AS first, max(received_at) AS last) AS seen"
    skeletons = (
        documents.where("text IS NOT NULL")
        .groupBy("root", skeleton(col("text")).alias("text"))
        .agg(expr(stats_sql))
    )
    nodes = skeletons.withColumn("members", object_members(col("text"))).selectExpr(
        "sha2(concat(root, text), 256) AS shape",
        "seen",
        "root AS key_path",
        "CAST(NULL AS STRING) AS value_kind",
        "members",
    )
    while True:
        for _ in range(LEVELS_PER_PASS):
            nodes = _expand_objects(nodes, dotted_keys)
        nodes = materialize(nodes)
        if nodes.where("members IS NOT NULL").isEmpty():
            break
    # Dotted keys can produce the same path twice, so deduplicate to count it once per row.
    return (
        nodes.where("value_kind IS NOT NULL")
        .drop("members")
        .distinct()
        .groupBy("key_path", "value_kind")
        .agg(
            expr("sum(seen.n) AS row_count"),
            expr("min(seen.first) AS first_seen"),
            expr("max(seen.last) AS last_seen"),
        )
        .withColumn("declared", col("key_path").isin(*PAYMENT_EVENT_SCHEMA))
    )


def malformed_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable lines from both source files, for the upstream producer to fix."""
    loan_lines = read_source(spark, data_dir, "loan_csv_lines")
    payment_lines = repartition_small_input(
        read_source(spark, data_dir, "payment_json_lines"), "line_no"
    )
    rejected_loans = parse_loan_lines(loan_lines).rejected.selectExpr(
        "'loans' AS source", "*"
    )
    rejected_payments = parse_payment_lines(payment_lines).rejected.selectExpr(
        "'payments' AS source", "*"
    )
    return rejected_loans.union(rejected_payments)


def payment_schema_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate payment lines against the event schema and store violations with their raw line."""
    lines = repartition_small_input(
        read_source(spark, data_dir, "payment_json_lines"), "line_no"
    )
    table = Warehouse.at(spark, output).table("payment_schema_violations")
    return table.replace(find_schema_violations(lines)).read().drop("line_text")


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types observed in the payment JSON, and when each appeared."""
    return build_key_inventory(
        repartition_small_input(open_book(spark, data_dir).raw_payments, "line_no")
    )
