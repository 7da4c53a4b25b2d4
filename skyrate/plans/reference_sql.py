"""Text pieces shared by the DuckDB reference queries kept beside each job.

The reference queries state in plain SQL what a job returns, over views
named after the raw tables (business, reviewer, review, tip, checkin,
weather). The tests run them in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from skyrate.functions.hours import WEEKDAYS
from skyrate.sources.inputs import ATTRIBUTE_FIELDS, HOURS_FIELDS, WEATHER_TYPES

WORD_PATTERN = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def title(expr: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '{WORD_PATTERN}'), "
        f"lambda p: upper(p[1]) || lower(p[2:])), '')"
    )


def station_city(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '(?s)^(.+)INTERNATIONAL') "
        f"THEN trim({title(f'regexp_extract({expr}, ' + chr(39) + '(?s)^(.+)INTERNATIONAL' + chr(39) + ', 1)')}) END"
    )


def quoted_literal(expr: str) -> str:
    inner = f"regexp_replace({expr}, '(?s)^u''(.*)''$', '\\1')"
    return (
        f"CASE WHEN {expr} LIKE 'u''%''' THEN {title(f'replace({inner}, ' + chr(39) + 'plus' + chr(39) + ', ' + chr(39) + '+' + chr(39) + ')')} "
        f"WHEN {expr} LIKE '''%''' THEN {title(f'replace({expr}, ' + chr(39) * 4 + ', ' + chr(39) * 2 + ')')} "
        f"ELSE {expr} END"
    )


def normalised_city(expr: str) -> str:
    return title(f"regexp_replace(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')")


TYPE_NAMES = [name for _, name in WEATHER_TYPES]
FLAG_ANY = ", ".join(f"bool_or(coalesce(trim({code}) = '1', false)) AS {name}" for code, name in WEATHER_TYPES)

# Current review versions: latest valid time, then useful, stars, text.
CURRENT_REVIEWS = """
current_reviews AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY CASE WHEN regexp_matches(date, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') THEN try_cast(date AS TIMESTAMP) END DESC NULLS LAST,
               useful DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST,
               user_id DESC NULLS LAST, business_id DESC NULLS LAST, date DESC NULLS LAST,
               funny DESC NULLS LAST, cool DESC NULLS LAST) AS rn
    FROM review) WHERE rn = 1)
"""

CITY_DAY_FLAGS = f"""
city_day_flags AS (
  SELECT {station_city('NAME')} AS city, CAST(DATE AS DATE) AS day, {FLAG_ANY}
  FROM weather WHERE regexp_matches(NAME, '(?s)^(.+)INTERNATIONAL')
  GROUP BY 1, 2)
"""

UNPIVOT_FLAGS = " UNION ALL ".join(
    f"SELECT city, '{n}' AS weather_type, {n} AS weather_value, review_count, rated_count, stars_sum FROM joined"
    for n in TYPE_NAMES
)

ATTRIBUTE_ROWS = ", ".join(f"{{'name': '{f}', 'value': attributes.{f}}}" for f in ATTRIBUTE_FIELDS)
HOURS_ROWS = ", ".join(f"{{'name': '{f}', 'value': hours.{f}}}" for f in HOURS_FIELDS)
WEEKDAY_LIST = WEEKDAYS
