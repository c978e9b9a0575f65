"""Named SQL views for dashboards. Definitions are stored in the lake, so no catalog or server is required.

Views are defined in SQL over a path, so they pick up new files after a refresh; a DataFrame-backed view would keep a
stale file listing. Definitions use table placeholders, so they stay valid for later releases or a relocated lake.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.text import quoted, text_sql
from cartlake.operators.frames import literal_rows, union_all
from cartlake.plans import gold, incremental, indicators, star
from cartlake.session import map_concurrently
from cartlake.sources.lake import GOLD, Lake, MissingTableError
from cartlake.sources.releases import open_lake

CATALOG, VIEWS = "catalog", "views"

# Maps each indicator view to its (label, review score, measure) columns.
_INDICATOR_COLUMNS = {
    "vw_receita_mensal": ("ano_mes", "NULL", "receita"),
    "vw_top_categorias": ("categoria", "NULL", "receita"),
    "vw_entrega_por_estado": ("estado", "NULL", "tempo_medio_entrega_dias"),
    "vw_pedidos_atrasados": ("NULL", "NULL", "percentual_pedidos_atrasados"),
    "vw_reviews": ("NULL", "review_score", "NULL"),
}


def view_definitions(lake: Lake) -> dict[str, str]:
    """Return SQL templates, keyed by dashboard view name, for four Gold table views and five indicator views."""
    table_views = {table: "SELECT * FROM {files}" for table in gold.STAR_KEYS}
    return table_views | {
        # Exclude the version and month columns that incremental updates add to the fact table.
        star.FACT: f"SELECT {', '.join(star.FACT_COLUMNS)} FROM {{files}}",
        "vw_receita_mensal": indicators.REVENUE_BY_MONTH,
        "vw_top_categorias": indicators.revenue_by_category_sql(
            lake.read(GOLD, star.PRODUCTS).columns
        ),
        "vw_entrega_por_estado": indicators.DELIVERY_BY_STATE,
        "vw_pedidos_atrasados": indicators.LATE_ORDERS,
        "vw_reviews": indicators.ORDERS_BY_SCORE,
    }


def create_views(
    lake: Lake, definitions: Mapping[str, str], database: str | None = None
) -> list[str]:
    """Create or replace views and return their names. Views are temporary unless a ``database`` is given."""

    def qualify_name(view: str) -> str:
        return f"{quoted(database)}.{view}" if database else view

    def create_view(view: str) -> None:
        tables_by_alias = {
            alias: qualify_name(table)
            for alias, table in indicators.TABLE_ALIASES.items()
        }
        query = definitions[view].format(
            files=indicators.gold_path_sql(lake, view), **tables_by_alias
        )
        lake.spark.sql(
            f"CREATE OR REPLACE {'' if database else 'TEMPORARY '}VIEW {qualify_name(view)} AS {query}"
        )

    map_concurrently(
        lake.spark,
        create_view,
        [view for view in definitions if view in gold.STAR_KEYS],
    )
    map_concurrently(
        lake.spark,
        create_view,
        [view for view in definitions if view not in gold.STAR_KEYS],
    )
    return list(map(qualify_name, definitions))


def publish_views(lake: Lake, database: str | None = None) -> list[str]:
    """Overwrite the view definitions stored in the lake and register them with ``create_views``."""
    current_lake = open_lake(lake.spark, lake.root)
    definitions = view_definitions(current_lake)
    lake.replace(
        CATALOG,
        VIEWS,
        literal_rows(
            lake.spark, definitions.items(), {"name": "string", "query": "string"}
        ),
    )
    return create_views(current_lake, definitions, database)


def read_view_definitions(lake: Lake) -> dict[str, str]:
    """Return the definitions last stored by ``publish_views``, or an empty dict if none were published."""
    definitions_df = lake.read_optional(CATALOG, VIEWS)
    return {} if definitions_df is None else dict(definitions_df.collect())


def open_views(
    spark: SparkSession, lake_root: str, release: int | None = None
) -> list[str]:
    """Register a lake's published views in the session and return their names."""
    definitions = read_view_definitions(Lake(spark, lake_root))
    if not definitions:
        raise MissingTableError(f"No views have been published in {lake_root}")
    return create_views(open_lake(spark, lake_root, release), definitions)


def view_sizes(spark: SparkSession, views: Iterable[str]) -> DataFrame:
    """Return each view's row count and, if it has an order count column, its total orders."""

    def summarize_view(view: str) -> DataFrame:
        df = spark.table(view)
        total_sql = (
            "zeroifnull(sum(total_pedidos))"
            if "total_pedidos" in df.columns
            else "bigint(NULL)"
        )
        return df.selectExpr(
            f"{text_sql(view)} AS view_name",
            "count(*) AS row_count",
            f"{total_sql} AS total_orders",
        )

    return union_all(map_concurrently(spark, summarize_view, views))


def indicator_figures(spark: SparkSession) -> DataFrame:
    """Union the five indicator views into one DataFrame with a common schema."""
    return union_all(
        spark.table(view).selectExpr(
            f"'{view}' AS view_name",
            f"string({label}) AS label",
            f"double({score}) AS review_score",
            f"double({measure}) AS measure",
            "total_pedidos",
        )
        for view, (label, score, measure) in _INDICATOR_COLUMNS.items()
    )


def publish_star(lake: Lake, data_dir: str) -> list[str]:
    """Build the star schema from an export or a lake's Silver layer, write it to Gold and publish its views."""
    lake.replace_all(
        GOLD,
        gold.build_star(gold.open_star_inputs(lake.spark, data_dir, *gold.STAR_INPUTS)),
    )
    return publish_views(lake)


def dashboard_views(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the star schema, publish the nine dashboard views and return their row and order counts."""
    return view_sizes(spark, publish_star(Lake(spark, lake_root), data_dir))


def stored_view_catalog(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish views, update the fact table and save indicators queried in a new session as ``dashboard_figures``."""
    lake = Lake(spark, lake_root)
    publish_star(lake, data_dir)
    incremental.order_fact_incremental(spark, data_dir, lake.root)
    new_session = spark.newSession()
    open_views(new_session, lake.root)
    return lake.store(GOLD, "dashboard_figures", indicator_figures(new_session))
