"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable

from morrow.spec import MOOD_STUDY, PanelSpec


def sql_literals(names: Iterable[str]) -> str:
    return ", ".join(f"'{name}'" for name in names)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format `template` with each name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def readings_sql(log_table: str = "observations", period: str = "time::DATE") -> str:
    return f"""
        SELECT id, {period} AS date, variable, CASE WHEN isfinite(value) THEN value END AS value
        FROM {log_table}
        WHERE id IS NOT NULL AND time IS NOT NULL AND variable IS NOT NULL"""


def period_values_sql(
    log_table: str = "observations",
    period: str = "time::DATE",
    spec: PanelSpec = MOOD_STUDY,
) -> str:
    return f"""
        SELECT id, date, variable, count(*) AS row_count,
               CASE WHEN variable IN ({sql_literals(spec.averaged)}) THEN avg(value)
                    ELSE coalesce(sum(value), 0) END AS value
        FROM ({readings_sql(log_table, period)})
        GROUP BY id, date, variable"""


def filled_series_sql(values_sql: str, variables: Iterable[str]) -> str:
    """Build SQL for gap-free daily series per id and variable: ``observed`` and each imputation."""
    return f"""
        WITH daily AS ({values_sql}),
        calendar AS (
            SELECT id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
            FROM daily GROUP BY id),
        cells AS (SELECT id, date, unnest([{sql_literals(variables)}]) AS variable FROM calendar),
        known AS (SELECT id, date, variable, value FROM daily WHERE value IS NOT NULL),
        means AS (SELECT id, variable, avg(value) AS mean FROM known GROUP BY id, variable)
        SELECT c.id, c.date, c.variable,
               CASE WHEN p.date = c.date THEN p.value END AS observed,
               p.value AS forward,
               n.value AS backward,
               CASE WHEN p.date = c.date THEN p.value
                    ELSE p.value + (n.value - p.value) * (c.date - p.date) / (n.date - p.date)
               END AS linear,
               CASE WHEN p.date = c.date THEN p.value
                    WHEN p.date IS NULL THEN m.mean
                    ELSE pow(0.9::DOUBLE, c.date - p.date) * p.value
                         + (1 - pow(0.9::DOUBLE, c.date - p.date)) * m.mean
               END AS decayed
        FROM cells c
        ASOF LEFT JOIN known p ON c.id = p.id AND c.variable = p.variable AND c.date >= p.date
        ASOF LEFT JOIN known n ON c.id = n.id AND c.variable = n.variable AND c.date <= n.date
        LEFT JOIN means m ON c.id = m.id AND c.variable = m.variable"""


def carry_across_ids_sql(value_expr: str) -> str:
    """Build SQL to forward-fill, then backfill, `value_expr` across ids in `filled_series_sql`."""
    return f"""coalesce(
        last_value({value_expr} IGNORE NULLS) OVER (PARTITION BY variable ORDER BY id, date),
        last_value({value_expr} IGNORE NULLS) OVER (PARTITION BY variable ORDER BY id DESC, date DESC)
    )"""


RATED_DAYS = f"""
    SELECT id, date, avg(value) AS mood, round_even(avg(value) / 0.5, 0)::INTEGER AS mood_class
    FROM ({readings_sql()})
    WHERE variable = 'mood' AND value IS NOT NULL
    GROUP BY id, date"""
