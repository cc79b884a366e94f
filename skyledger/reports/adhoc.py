"""Validate and run user-supplied SELECT queries against the star schema.

Validation uses Spark's parser, because checking the first keyword would allow `WITH ... INSERT`, and a keyword
denylist would reject harmless identifiers and comments. It inspects the unresolved logical plan, so no other table or
file is ever opened. It prevents callers from modifying data or reading outside the star schema, but does not limit
query cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import project
from skyledger.sources.star import STAR_TABLES, Star
from skyledger.sources.storage import materialize

# Default query: compare weekend and weekday departure delays by origin state.
WEEKEND_DELAYS_BY_STATE = """
    SELECT state_code, is_weekend, count(*) AS flights, avg(departure_delay_minutes) AS avg_departure_delay
    FROM fact_flight
    JOIN dim_date USING (date_key)
    JOIN dim_airport ON airport_key = origin_airport_key
    GROUP BY state_code, is_weekend
"""

# Functions that call into the JVM.
_REFLECTION_FUNCTIONS = {"reflect", "try_reflect", "java_method"}
# Table-valued functions that generate rows only from their arguments.
_GENERATOR_FUNCTIONS = {
    "explode",
    "explode_outer",
    "inline",
    "inline_outer",
    "json_tuple",
    "posexplode",
    "posexplode_outer",
    "range",
    "stack",
}
# Plan node types that are always rejected, mapped to their error messages.
_DISALLOWED_NODES = {
    "ScriptTransformation": "Scripts are not allowed",
    "ExpressionWithUnresolvedIdentifier": "Names must be spelled out",
    "PlanWithUnresolvedIdentifier": "Names must be spelled out",
}


class QueryRejectedError(ValueError):
    """Raised when a statement is not a single SELECT against the star schema."""


@dataclass(frozen=True)
class QueryResult:
    """Ad-hoc query result. `rows` is materialized to shared storage so callers can paginate results of any size."""

    columns: list[str]
    rows: DataFrame
    row_count: int


def _iter_jvm(iterator: JavaObject) -> Iterator[Any]:
    while iterator.hasNext():
        yield iterator.next()


def _name_parts(parts: JavaObject) -> list[str]:
    return [part.lower() for part in _iter_jvm(parts.iterator())]


class _PlanValidator:
    """Validates every field of a parsed plan, so subqueries, named windows and hints cannot bypass the checks."""

    def __init__(self, spark: SparkSession):
        self._product, self._iterable = map(
            spark._jvm.Class.forName, ("scala.Product", "scala.collection.Iterable")
        )
        self._fold = (
            str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
        )

    def check(self, node: Any, allowed_tables: frozenset[str]) -> None:
        """Recursively validate `node`. `allowed_tables` holds the star schema tables and the CTEs in scope."""
        if not isinstance(node, JavaObject):
            return
        if self._iterable.isInstance(node):
            children = _iter_jvm(node.iterator())
        elif not self._product.isInstance(node):
            return
        elif (node_type := node.productPrefix()) == "UnresolvedWith":
            for cte in _iter_jvm(node.cteRelations().iterator()):
                allowed_with_cte = allowed_tables | {self._fold(cte._1())}
                self.check(
                    cte._2(),
                    allowed_with_cte if node.allowRecursion() else allowed_tables,
                )
                allowed_tables = allowed_with_cte
            children = [node.child()]
        else:
            self._check_names(node_type, node, allowed_tables)
            children = _iter_jvm(node.productIterator())
        for child in children:
            self.check(child, allowed_tables)

    def _check_names(
        self, node_type: str, node: JavaObject, allowed_tables: frozenset[str]
    ) -> None:
        if node_type in _DISALLOWED_NODES:
            raise QueryRejectedError(_DISALLOWED_NODES[node_type])
        if node_type == "UnresolvedRelation":
            *qualifiers, name = _iter_jvm(node.multipartIdentifier().iterator())
            if qualifiers or self._fold(name) not in allowed_tables:
                raise QueryRejectedError("Only the tables of the star may be read")
        elif (
            node_type == "UnresolvedTableValuedFunction"
            and ".".join(_name_parts(node.name())) not in _GENERATOR_FUNCTIONS
        ):
            raise QueryRejectedError("Only the tables of the star may be read")
        elif (
            node_type == "UnresolvedFunction"
            and (name := _name_parts(node.nameParts())[-1]) in _REFLECTION_FUNCTIONS
        ):
            raise QueryRejectedError(f"{name} is not allowed")
        elif (
            node_type == "UnresolvedGenerator"
            and (name := node.name().unquotedString().lower())
            not in _GENERATOR_FUNCTIONS
        ):
            raise QueryRejectedError(f"{name} is not allowed")


def guarded_select(star: Star, query: str) -> DataFrame:
    """Return the query as a lazy DataFrame. Raise QueryRejectedError unless it is a SELECT against the star schema."""
    spark = star.fact.sparkSession
    query = query.strip().removesuffix(";")
    # Spark substitutes config values and environment variables before parsing, even inside strings and comments.
    if "${" in query:
        raise QueryRejectedError("Variable substitution is not allowed")
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    except AnalysisException as error:
        raise QueryRejectedError("Only a single SELECT statement is allowed") from error
    _PlanValidator(spark).check(plan, frozenset(STAR_TABLES))
    with star.as_views():
        return spark.sql(query)


def answer(star: Star, query: str) -> QueryResult:
    """Validate a SELECT, execute it once, and return its columns, rows and row count."""
    df = guarded_select(star, query)
    # Use positional names because Parquet rejects duplicate column names, which a SELECT can produce.
    materialized_df = materialize(
        df.toDF(*(f"column_{index}" for index in range(len(df.columns)))), "answer"
    )
    return QueryResult(
        df.columns, materialized_df.toDF(*df.columns), materialized_df.count()
    )


def guarded_adhoc_select(
    spark: SparkSession, data_dir: str, query: str = WEEKEND_DELAYS_BY_STATE
) -> DataFrame:
    """Run a user-supplied SELECT against the star schema and append the total `row_count` to each row."""
    result = answer(Star.at(spark, data_dir), query)
    return project(result.rows, "*", row_count=f"{result.row_count}L")
