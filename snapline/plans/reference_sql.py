"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is an independent, row-at-a-time statement of a result over
the input tables registered as views under their own names.  The tests run
these in DuckDB and compare them with the Spark jobs.  They are written for
clarity, not speed: windows rather than partial aggregation, no skew care.
"""

from __future__ import annotations

_COMPONENTS = ("bills", "coupons", "floaters", "linkers", "agency_debt", "mbs", "cmbs")
_VALUES = _COMPONENTS + ("total",)


def _amount(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(trim({c}) AS DECIMAL(24,2)) END"
    )


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END"
    )


_V = ", ".join(_VALUES)
_TYPED = ", ".join(f"{_amount(c)} AS {c}" for c in _VALUES)
_ZEROED = ", ".join(f"coalesce({c}, 0)::DECIMAL(24,2) AS {c}" for c in _VALUES)

# Landing rows with typed cells, exact copies removed.
TYPED_LANDING_CTE = f"""
typed AS (
  SELECT DISTINCT batch_id, line_no, feed_id, {_date('as_of_date')} AS as_of_date, {_TYPED}
  FROM landing_rows
)"""

# H: first copy per feed and date in (batch_id, line_no) order.
HISTORY_CTE = TYPED_LANDING_CTE + f""",
history AS (
  SELECT feed_id, as_of_date, {_V}, batch_id, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, as_of_date ORDER BY batch_id, line_no) AS rn
    FROM typed WHERE as_of_date IS NOT NULL) WHERE rn = 1
),
loaded AS (SELECT feed_id, as_of_date, {_ZEROED} FROM history)"""

LANDING_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

LOAD_WIDE_SQL = f"WITH {HISTORY_CTE} SELECT * FROM loaded"

COERCE_NUMERIC_SQL = f"WITH {TYPED_LANDING_CTE} SELECT * FROM typed"

PERIOD_CHANGE_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, as_of_date, total,
       total - lag(total) OVER (PARTITION BY feed_id ORDER BY as_of_date) AS change
FROM loaded"""

ROLLING_CHANGE_SQL = f"""WITH {HISTORY_CTE}, c AS (
SELECT feed_id, as_of_date, total,
       total - lag(total) OVER (PARTITION BY feed_id ORDER BY as_of_date) AS change
FROM loaded)
SELECT feed_id, as_of_date, change,
  CAST(sum(change) OVER w AS DOUBLE) / nullif(count(change) OVER w, 0) AS rolling_change
FROM c WINDOW w AS (PARTITION BY feed_id ORDER BY as_of_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""

WEEKLY_CHANGE_SQL = f"""SELECT feed_id, as_of_date, CAST(change AS DOUBLE) AS change, rolling_change
FROM ({ROLLING_CHANGE_SQL})"""

TRAILING_YEARS_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, as_of_date, {_V} FROM (
  SELECT *, max(as_of_date) OVER (PARTITION BY feed_id) AS latest FROM loaded)
WHERE as_of_date >= CAST(latest - INTERVAL 60 MONTH AS DATE)"""

_ANCHORED = f"""{HISTORY_CTE},
anchored AS (
  SELECT l.*, coalesce(f.anchor_date, DATE '2017-06-01') AS anchor
  FROM loaded l LEFT JOIN feeds f USING (feed_id)
),
effective AS (
  SELECT feed_id, coalesce(min(CASE WHEN as_of_date >= anchor THEN as_of_date END), min(as_of_date)) AS eff,
         min(as_of_date) AS first_date, any_value(anchor) AS anchor
  FROM anchored GROUP BY feed_id
),
kept AS (
  SELECT a.feed_id, a.as_of_date, a.total, e.eff FROM anchored a JOIN effective e USING (feed_id)
  WHERE a.as_of_date >= e.eff
)"""

SINCE_ANCHOR_SQL = f"WITH {_ANCHORED} SELECT feed_id, as_of_date, total FROM kept"

CHANGE_SINCE_ANCHOR_SQL = f"""WITH {_ANCHORED}
SELECT k.feed_id, k.as_of_date, k.total, k.total - b.total AS cumulative_change
FROM kept k JOIN kept b ON b.feed_id = k.feed_id AND b.as_of_date = k.eff"""

REPORT_CUMULATIVE_SQL = f"""WITH {_ANCHORED}
SELECT k.feed_id, k.as_of_date, k.eff AS anchor_date, CAST(k.total - b.total AS DOUBLE) AS cumulative_change
FROM kept k JOIN kept b ON b.feed_id = k.feed_id AND b.as_of_date = k.eff"""

RESOLVE_ANCHOR_SQL = f"""WITH {HISTORY_CTE}
SELECT h.feed_id, coalesce(any_value(f.anchor_date), DATE '2017-06-01') AS anchor,
  coalesce(min(CASE WHEN h.as_of_date >= coalesce(f.anchor_date, DATE '2017-06-01') THEN h.as_of_date END),
           min(h.as_of_date)) AS effective_anchor,
  greatest(coalesce(any_value(f.anchor_date), DATE '2017-06-01'), min(h.as_of_date)) AS heading_date
FROM history h LEFT JOIN feeds f USING (feed_id) GROUP BY h.feed_id"""

_UNION_COMPONENTS = " UNION ALL ".join(
    f"SELECT feed_id, as_of_date, '{c}' AS category, {i} AS position, {c} AS amount, "
    f"CAST({' + '.join(_COMPONENTS[:i])} AS DECIMAL(30,2)) AS upper FROM loaded"
    for i, c in enumerate(_COMPONENTS, start=1)
)

STACKED_BANDS_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, as_of_date, category, position, amount, CAST(upper - amount AS DECIMAL(30,2)) AS lower, upper
FROM ({_UNION_COMPONENTS})"""

SAFE_SHARE_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, as_of_date, category,
  CASE WHEN total = 0 THEN 0.0 ELSE CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) END + 0.0 AS share
FROM (""" + " UNION ALL ".join(
    f"SELECT feed_id, as_of_date, '{c}' AS category, {c} AS amount, total FROM loaded" for c in _COMPONENTS
) + ")"

REPORT_TOTAL_SQL = f"""WITH {HISTORY_CTE},
t AS (SELECT * FROM (SELECT *, max(as_of_date) OVER (PARTITION BY feed_id) AS latest FROM loaded)
      WHERE as_of_date >= CAST(latest - INTERVAL 60 MONTH AS DATE)),
m AS (SELECT t.feed_id, t.as_of_date, t.total, coalesce(f.anchor_date, DATE '2017-06-01') AS marker_date
      FROM t LEFT JOIN feeds f USING (feed_id))
SELECT feed_id, as_of_date, CAST(total AS DOUBLE) AS total, marker_date,
  marker_date BETWEEN min(as_of_date) OVER (PARTITION BY feed_id) AND max(as_of_date) OVER (PARTITION BY feed_id)
    AS marker_shown
FROM m"""

STORED_DATES_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, count(*) AS n_dates, min(as_of_date) AS first_date, max(as_of_date) AS last_date
FROM history GROUP BY feed_id"""

HIGH_WATER_MARK_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, max(h.as_of_date) AS mark
FROM (SELECT feed_id FROM feeds UNION SELECT feed_id FROM history) k
LEFT JOIN history h USING (feed_id) GROUP BY feed_id"""

NEGATIVE_TOTALS_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, as_of_date, total FROM history WHERE total < 0"""

_SUM = " + ".join(f"coalesce({c}, 0)" for c in _COMPONENTS)

COMPONENT_SUM_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, as_of_date, CAST({_SUM} AS DECIMAL(30,2)) AS comp_sum, total,
       CAST({_SUM} - total AS DECIMAL(31,2)) AS diff
FROM history"""

RECONCILIATION_FLAGS_SQL = f"""WITH {HISTORY_CTE},
d AS (SELECT feed_id, as_of_date, total, CAST({_SUM} - total AS DECIMAL(31,2)) AS diff FROM history)
SELECT feed_id, as_of_date, diff, CAST(1000 + 0.005 * abs(total) AS DECIMAL(30,5)) AS "limit",
       abs(diff) > CAST(1000 + 0.005 * abs(total) AS DECIMAL(30,5)) AS off
FROM d"""

RECONCILIATION_CHECK_SQL = f"""SELECT feed_id, count(*) AS n_off, CAST(max(abs(diff)) AS DECIMAL(31,2)) AS worst
FROM ({RECONCILIATION_FLAGS_SQL}) WHERE off GROUP BY feed_id"""

NEGATIVE_COMPONENTS_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, component, count(*) AS n_rows, min(v) AS min_value FROM (""" + " UNION ALL ".join(
    f"SELECT feed_id, '{c}' AS component, {c} AS v FROM history" for c in _COMPONENTS
) + ") WHERE v < 0 GROUP BY feed_id, component"

CHECK_NUMERIC_WIDE_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, column_name, count(*) AS n_rows FROM (""" + " UNION ALL ".join(
    f"SELECT feed_id, '{c}' AS column_name, {c} AS v FROM history" for c in _VALUES
) + ") WHERE v IS NULL GROUP BY feed_id, column_name"

LONG_TYPED_CTE = f"""
lt AS (
  SELECT feed_id, {_date('as_of_date')} AS as_of_date, category, {_amount('amount')} AS amount,
         CASE WHEN category IS NULL OR trim(category) = '' THEN NULL ELSE category END AS cat,
         coalesce(lower(category) = 'total', false) AS is_total
  FROM holdings_long
)"""

PROFILE_LONG_SQL = f"""WITH {LONG_TYPED_CTE}
SELECT feed_id, count(*) AS n_rows, count(DISTINCT cat) AS n_categories FROM lt GROUP BY feed_id"""

CHECK_NUMERIC_LONG_SQL = f"""WITH {LONG_TYPED_CTE}
SELECT feed_id, count(*) AS n_rows FROM lt WHERE amount IS NULL GROUP BY feed_id"""

NEGATIVE_TOTALS_LONG_SQL = f"""WITH {LONG_TYPED_CTE}
SELECT feed_id, as_of_date, category, amount FROM lt WHERE is_total AND amount < 0"""

NEGATIVES_BY_CATEGORY_SQL = f"""WITH {LONG_TYPED_CTE}
SELECT feed_id, cat AS category, count(*) AS n_rows, min(amount) AS min_amount
FROM lt WHERE cat IS NOT NULL AND NOT is_total AND amount < 0 GROUP BY feed_id, cat"""

DUPLICATE_DATES_SQL = f"""WITH {TYPED_LANDING_CTE}
SELECT feed_id, as_of_date, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT ({_V})) AS n_versions, min(batch_id) AS first_batch_id
FROM typed WHERE as_of_date IS NOT NULL GROUP BY feed_id, as_of_date HAVING count(*) > 1"""

WEEKLY_CALENDAR_SQL = """
SELECT feed_id, CAST(d AS DATE) AS as_of_date
FROM feeds, generate_series(CAST(first_date AS TIMESTAMP), TIMESTAMP '2026-12-31', INTERVAL 1 DAY) g(d)
WHERE as_of_weekday BETWEEN 0 AND 6 AND isodow(d) - 1 = as_of_weekday"""

REQUEST_URLS_SQL = f"""SELECT c.feed_id, c.as_of_date,
  replace(f.url_template, '{{date}}', strftime(c.as_of_date, '%Y-%m-%d')) AS url
FROM ({WEEKLY_CALENDAR_SQL}) c JOIN feeds f USING (feed_id)"""

NEXT_PERIOD_SQL = f"""WITH {HISTORY_CTE},
m AS (SELECT feed_id, max(as_of_date) AS mark FROM history GROUP BY feed_id)
SELECT m.feed_id, m.mark,
  CAST(m.mark + INTERVAL (((f.as_of_weekday - (isodow(m.mark) - 1) + 6) % 7 + 7) % 7 + 1) DAY AS DATE) AS next_date
FROM m JOIN feeds f USING (feed_id)"""

_SURVIVOR_CTE = TYPED_LANDING_CTE + f""",
dated AS (SELECT * FROM typed WHERE as_of_date IS NOT NULL),
surv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, as_of_date ORDER BY batch_id, line_no) AS rn
                 FROM dated) WHERE rn = 1
)"""

_CHANGED = " + ".join(f"CASE WHEN d.{c} IS NOT DISTINCT FROM s.{c} THEN 0 ELSE 1 END" for c in _VALUES)

REVISION_AUDIT_SQL = f"""WITH {_SURVIVOR_CTE}
SELECT d.batch_id, d.line_no, d.feed_id, d.as_of_date, s.batch_id AS survivor_batch_id,
       CAST({_CHANGED} AS INTEGER) AS n_changed, d.total - s.total AS total_diff
FROM dated d JOIN surv s USING (feed_id, as_of_date)
WHERE (d.batch_id, d.line_no) <> (s.batch_id, s.line_no) AND {_CHANGED} > 0"""

_UNCHANGED = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in _VALUES)

VERSION_HISTORY_SQL = f"""WITH typed AS (
  SELECT DISTINCT batch_id, line_no, landed_at, feed_id, {_date('as_of_date')} AS as_of_date, {_TYPED} FROM landing_rows),
marked AS (
  SELECT *, CASE WHEN lag(batch_id) OVER w IS NOT NULL AND {_UNCHANGED} THEN 0 ELSE 1 END AS starts
  FROM typed WHERE as_of_date IS NOT NULL
  WINDOW w AS (PARTITION BY feed_id, as_of_date ORDER BY batch_id, line_no)),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY feed_id, as_of_date ORDER BY batch_id, line_no) AS INT) AS version FROM marked),
counted AS (SELECT *, count(*) OVER (PARTITION BY feed_id, as_of_date, version) AS n_rows FROM numbered)
SELECT feed_id, as_of_date, version, {_V}, n_rows, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY feed_id, as_of_date ORDER BY version) AS valid_to
FROM counted WHERE starts = 1"""

LATE_ARRIVALS_SQL = f"""WITH {_SURVIVOR_CTE},
landed AS (SELECT DISTINCT batch_id, line_no, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day FROM landing_rows),
late AS (SELECT d.* FROM dated d JOIN landed l USING (batch_id, line_no) WHERE date_diff('day', d.as_of_date, l.landed_day) > 30)
SELECT d.feed_id,
  CASE WHEN (d.batch_id, d.line_no) = (s.batch_id, s.line_no) THEN 'late_new'
       WHEN {_CHANGED} = 0 THEN 'late_copy' ELSE 'late_revision' END AS class,
  count(*) AS n_rows
FROM late d JOIN surv s USING (feed_id, as_of_date) GROUP BY ALL"""

CHECK_DATE_ORDER_SQL = f"""WITH {TYPED_LANDING_CTE},
r AS (SELECT feed_id, as_of_date,
        last_value(as_of_date IGNORE NULLS) OVER (PARTITION BY feed_id ORDER BY batch_id, line_no
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM typed)
SELECT feed_id, count(*) FILTER (WHERE as_of_date IS NULL) AS n_missing,
       count(*) FILTER (WHERE as_of_date < prev) AS n_backwards,
       count(*) FILTER (WHERE as_of_date IS NULL) = 0 AND count(*) FILTER (WHERE as_of_date < prev) = 0 AS passed
FROM r GROUP BY feed_id"""

APPROX_STORED_DATES_SQL = f"""WITH {TYPED_LANDING_CTE}
SELECT feed_id, count(DISTINCT as_of_date) AS n_dates_approx, count(*) AS n_rows
FROM typed GROUP BY feed_id HAVING count(as_of_date) > 0"""

_CAL = """SELECT feed_id, CAST(d AS DATE) AS as_of_date
FROM feeds, generate_series(CAST(first_date AS TIMESTAMP), TIMESTAMP '2026-12-31', INTERVAL 1 DAY) g(d)
WHERE as_of_weekday BETWEEN 0 AND 6 AND isodow(d) - 1 = as_of_weekday"""

BACKFILL_REQUESTS_SQL = f"""WITH {HISTORY_CTE}
SELECT c.feed_id, c.as_of_date, replace(f.url_template, '{{date}}', strftime(c.as_of_date, '%Y-%m-%d')) AS url
FROM ({_CAL}) c JOIN feeds f USING (feed_id)
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.feed_id = c.feed_id AND h.as_of_date = c.as_of_date)"""

GAP_REPORT_SQL = f"""WITH {HISTORY_CTE},
span AS (SELECT h.feed_id, min(h.as_of_date) AS lo, max(h.as_of_date) AS hi, any_value(f.as_of_weekday) AS wd
         FROM history h JOIN feeds f USING (feed_id) WHERE f.as_of_weekday BETWEEN 0 AND 6 GROUP BY h.feed_id),
cal AS (SELECT s.feed_id, CAST(d AS DATE) AS as_of_date FROM span s,
        generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
        WHERE isodow(d) - 1 = s.wd),
miss AS (SELECT c.* FROM cal c WHERE NOT EXISTS
         (SELECT 1 FROM history h WHERE h.feed_id = c.feed_id AND h.as_of_date = c.as_of_date)),
grp AS (SELECT *, date_diff('day', DATE '1970-01-01', as_of_date) / 7
                  - row_number() OVER (PARTITION BY feed_id ORDER BY as_of_date) AS g FROM miss)
SELECT feed_id, min(as_of_date) AS gap_start, max(as_of_date) AS gap_end, CAST(count(*) AS INTEGER) AS n_missing
FROM grp GROUP BY feed_id, g"""

MARKER_IN_RANGE_SQL = f"""WITH {HISTORY_CTE},
span AS (SELECT feed_id, min(as_of_date) AS lo, max(as_of_date) AS hi FROM history GROUP BY feed_id),
m AS (SELECT marker_id, feed_id, label,
        CASE WHEN regexp_full_match(trim(marker_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
             THEN CAST(try_strptime(substr(trim(marker_date), 1, 10), '%Y-%m-%d') AS DATE) END AS marker_date
      FROM markers)
SELECT m.marker_id, s.feed_id, m.marker_date, m.label,
       coalesce(m.marker_date BETWEEN s.lo AND s.hi, false) AS shown
FROM m JOIN span s ON m.feed_id = s.feed_id OR m.feed_id IS NULL"""

RANGE_PRESETS_SQL = f"""WITH {HISTORY_CTE},
c AS (SELECT feed_id, as_of_date, total,
        total - lag(total) OVER (PARTITION BY feed_id ORDER BY as_of_date) AS change,
        max(as_of_date) OVER (PARTITION BY feed_id) AS latest FROM loaded),
p AS (SELECT * FROM (VALUES ('6m', 6), ('1y', 12), ('2y', 24), ('all', NULL)) t(preset, months))
SELECT p.preset, c.feed_id, c.as_of_date, c.total, c.change FROM c, p
WHERE p.months IS NULL OR c.as_of_date >= CAST(c.latest - to_months(p.months) AS DATE)"""

WIDE_TO_LONG_SQL = """SELECT DISTINCT batch_id, line_no, feed_id, as_of_date, category, amount FROM (""" + " UNION ALL ".join(
    f"SELECT batch_id, line_no, feed_id, as_of_date, '{c}' AS category, {c} AS amount FROM landing_rows" for c in _VALUES
) + ")"

DATE_PARSE_FORMAT_SQL = """WITH t AS (
  SELECT as_of_date AS text FROM landing_rows UNION SELECT as_of_date FROM holdings_long
  UNION SELECT marker_date FROM markers),
p AS (SELECT text,
  CASE WHEN regexp_full_match(trim(text), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
       THEN CAST(try_strptime(substr(trim(text), 1, 10), '%Y-%m-%d') AS DATE) END AS parsed
  FROM t WHERE text IS NOT NULL)
SELECT text, parsed, strftime(parsed, '%Y-%m-%d') AS iso FROM p"""

PROFILE_WIDE_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, count(*) AS n_rows,
  ['as_of_date', 'bills', 'coupons', 'floaters', 'linkers', 'agency_debt', 'mbs', 'cmbs', 'total'] AS columns
FROM history GROUP BY feed_id"""

_NEG_COMP = " OR ".join(f"{c} < 0" for c in _COMPONENTS)
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in _VALUES)

OFFENDING_ROWS_WIDE_SQL = f"""WITH {HISTORY_CTE},
f AS (SELECT feed_id, as_of_date, total,
        abs(CAST({_SUM} - total AS DECIMAL(31,2))) > CAST(1000 + 0.005 * abs(total) AS DECIMAL(30,5)) AS off,
        ({_ANY_NULL}) AS nn, coalesce({_NEG_COMP}, false) AS nc
      FROM history),
r AS (SELECT feed_id, as_of_date, list_filter([CASE WHEN nn THEN 'non_numeric' END,
        CASE WHEN total < 0 THEN 'negative_total' END, CASE WHEN nc THEN 'negative_component' END,
        CASE WHEN off THEN 'reconciliation' END], lambda x: x IS NOT NULL) AS rules FROM f)
SELECT feed_id, as_of_date, rules,
  CASE WHEN list_contains(rules, 'non_numeric') OR list_contains(rules, 'negative_total') THEN 'fail' ELSE 'warn' END
    AS severity
FROM r WHERE len(rules) > 0"""

OFFENDING_ROWS_LONG_SQL = f"""WITH {LONG_TYPED_CTE.replace('FROM holdings_long', ', holdings_long.as_of_date AS raw_date, holdings_long.amount AS raw_amount FROM holdings_long')}
SELECT feed_id, raw_date AS as_of_date, category, raw_amount AS amount, rules FROM (
  SELECT *, list_filter([CASE WHEN as_of_date IS NULL THEN 'missing_date' END,
     CASE WHEN amount IS NULL THEN 'non_numeric' END,
     CASE WHEN is_total AND amount < 0 THEN 'negative_total' END,
     CASE WHEN NOT is_total AND cat IS NOT NULL AND amount < 0 THEN 'negative_category' END], lambda x: x IS NOT NULL) AS rules
  FROM lt) WHERE len(rules) > 0"""

VALIDATE_WIDE_SQL = f"""WITH {HISTORY_CTE},
f AS (SELECT *, CAST({_SUM} - total AS DECIMAL(31,2)) AS diff,
        abs(CAST({_SUM} - total AS DECIMAL(31,2))) > CAST(1000 + 0.005 * abs(total) AS DECIMAL(30,5)) AS off
      FROM history),
feeds_all AS (SELECT DISTINCT feed_id FROM typed),
rows AS (
  SELECT feed_id, 'missing_date' AS rule, 'fail' AS severity, NULL AS subject, count(*) AS n_rows,
         CAST(NULL AS DECIMAL(38,2)) AS worst FROM typed WHERE as_of_date IS NULL GROUP BY feed_id
  UNION ALL """ + " UNION ALL ".join(
    f"SELECT feed_id, 'non_numeric', 'fail', '{c}', count(*) FILTER (WHERE {c} IS NULL), NULL FROM f GROUP BY feed_id"
    for c in _VALUES
) + """
  UNION ALL SELECT feed_id, 'negative_total', 'fail', NULL, count(*) FILTER (WHERE total < 0),
     min(total) FILTER (WHERE total < 0) FROM f GROUP BY feed_id
  UNION ALL """ + " UNION ALL ".join(
    f"SELECT feed_id, 'negative_component', 'warn', '{c}', count(*) FILTER (WHERE {c} < 0), min({c}) FILTER (WHERE {c} < 0) "
    f"FROM f GROUP BY feed_id" for c in _COMPONENTS
) + """
  UNION ALL SELECT feed_id, 'reconciliation', 'warn', NULL, count(*) FILTER (WHERE off),
     max(abs(diff)) FILTER (WHERE off) FROM f GROUP BY feed_id
  UNION ALL SELECT a.feed_id, 'profile', 'info', NULL, count(h.feed_id), NULL
     FROM feeds_all a LEFT JOIN history h USING (feed_id) GROUP BY a.feed_id
)
SELECT feed_id, rule, severity, subject, n_rows, CAST(worst AS DECIMAL(38,2)) AS worst FROM rows
WHERE n_rows > 0 OR rule = 'profile'"""

VALIDATE_LONG_SQL = f"""WITH {LONG_TYPED_CTE},
rows AS (
  SELECT feed_id, 'missing_date' AS rule, 'fail' AS severity, NULL AS subject,
         count(*) FILTER (WHERE as_of_date IS NULL) AS n_rows, CAST(NULL AS DECIMAL(38,2)) AS worst FROM lt GROUP BY feed_id
  UNION ALL SELECT feed_id, 'non_numeric', 'fail', NULL, count(*) FILTER (WHERE amount IS NULL), NULL FROM lt GROUP BY feed_id
  UNION ALL SELECT feed_id, 'negative_total', 'fail', NULL, count(*) FILTER (WHERE is_total AND amount < 0),
     min(amount) FILTER (WHERE is_total AND amount < 0) FROM lt GROUP BY feed_id
  UNION ALL SELECT feed_id, 'negative_category', 'warn', cat, count(*), min(amount) FROM lt
     WHERE cat IS NOT NULL AND NOT is_total AND amount < 0 GROUP BY feed_id, cat
  UNION ALL SELECT feed_id, 'profile_rows', 'info', NULL, count(*), NULL FROM lt GROUP BY feed_id
  UNION ALL SELECT feed_id, 'profile_categories', 'info', NULL, count(DISTINCT cat), NULL FROM lt GROUP BY feed_id
)
SELECT feed_id, rule, severity, subject, n_rows, CAST(worst AS DECIMAL(38,2)) AS worst FROM rows
WHERE n_rows > 0 OR rule LIKE 'profile%'"""

_LEVELS_BASE = f"""{HISTORY_CTE},
t AS (SELECT * FROM (SELECT *, max(as_of_date) OVER (PARTITION BY feed_id) AS latest FROM loaded)
      WHERE as_of_date >= CAST(latest - INTERVAL 60 MONTH AS DATE))"""

_LABELS = {"bills": "Bills", "coupons": "Coupons", "floaters": "Floaters", "linkers": "Linkers",
           "agency_debt": "Agency Debt", "mbs": "Mbs", "cmbs": "Cmbs"}

REPORT_COMPOSITION_LEVELS_SQL = f"""WITH {_LEVELS_BASE}
""" + " UNION ALL ".join(
    f"SELECT feed_id, as_of_date, '{c}' AS category, '{_LABELS[c]}' AS label, CAST({c} AS DOUBLE) AS amount, "
    f"CAST({' + '.join(_COMPONENTS[:i])} - {c} AS DOUBLE) AS lower, CAST({' + '.join(_COMPONENTS[:i])} AS DOUBLE) AS upper FROM t"
    for i, c in enumerate(_COMPONENTS, start=1)
)

def _share(c: str) -> str:
    return f"(CASE WHEN total = 0 THEN 0.0 ELSE CAST({c} AS DOUBLE) / CAST(total AS DOUBLE) END + 0.0)"


REPORT_COMPOSITION_SHARES_SQL = f"""WITH {_LEVELS_BASE}
""" + " UNION ALL ".join(
    f"SELECT feed_id, as_of_date, '{c}' AS category, '{_LABELS[c]}' AS label, {_share(c)} AS share, "
    f"({' + '.join(_share(x) for x in _COMPONENTS[:i])}) - {_share(c)} + 0.0 AS lower, "
    f"({' + '.join(_share(x) for x in _COMPONENTS[:i])}) + 0.0 AS upper FROM t"
    for i, c in enumerate(_COMPONENTS, start=1)
)

EXPORT_LONG_CSV_SQL = f"""WITH {HISTORY_CTE}
SELECT CAST(feed_id AS VARCHAR) AS feed_id, strftime(as_of_date, '%Y-%m-%d') AS as_of_date, category,
       CAST(amount AS VARCHAR) AS amount FROM (""" + " UNION ALL ".join(
    f"SELECT feed_id, as_of_date, '{c}' AS category, {c} AS amount FROM history" for c in _VALUES
) + ")"

DEDUPE_KEEP_FIRST_SQL = f"""WITH d AS (
  SELECT batch_id, line_no, file_name, landed_at, feed_id, {_date('as_of_date')} AS as_of_date, {_V}
  FROM landing_rows)
SELECT batch_id, line_no, file_name, landed_at, feed_id, as_of_date, {_V} FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id, as_of_date ORDER BY batch_id, line_no) AS rn
  FROM d WHERE as_of_date IS NOT NULL) WHERE rn = 1"""

COMPONENT_CHANGE_SQL = f"""WITH {HISTORY_CTE}
SELECT feed_id, as_of_date, category, amount,
       amount - lag(amount) OVER (PARTITION BY feed_id, category ORDER BY as_of_date) AS change
FROM (""" + " UNION ALL ".join(
    f"SELECT feed_id, as_of_date, '{c}' AS category, {c} AS amount FROM loaded" for c in _VALUES
) + ")"

# Every Wednesday with the feeds that take part, each at its latest row on or before it.
GROUP_TOTALS_SQL = f"""WITH {HISTORY_CTE},
span AS (SELECT feed_id, min(as_of_date) AS lo, max(as_of_date) AS hi FROM loaded GROUP BY feed_id),
days AS (SELECT feed_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
levels AS (
  SELECT d.feed_id, d.day, l.* EXCLUDE (feed_id, as_of_date)
  FROM days d ASOF JOIN loaded l ON d.feed_id = l.feed_id AND d.day >= l.as_of_date WHERE isodow(d.day) = 3)
SELECT f.currency, v.day AS as_of_date, count(*) AS n_feeds, {", ".join(f"CAST(sum({c}) AS DECIMAL(38,2)) AS {c}" for c in _VALUES)}
FROM levels v LEFT JOIN feeds f ON f.feed_id = v.feed_id GROUP BY f.currency, v.day"""

# Ranks of a feed's rows counted from each marker outwards.
MARKER_IMPACT_SQL = f"""WITH {HISTORY_CTE},
c AS (SELECT feed_id, as_of_date, total, total - lag(total) OVER (PARTITION BY feed_id ORDER BY as_of_date) AS change FROM loaded),
m AS (SELECT marker_id, feed_id, marker_date, label FROM ({MARKER_IN_RANGE_SQL}) WHERE shown),
r AS (
  SELECT m.marker_id, m.feed_id, m.marker_date, m.label, c.total, c.change, c.as_of_date > m.marker_date AS later,
         row_number() OVER (PARTITION BY m.marker_id, m.feed_id, c.as_of_date > m.marker_date
                            ORDER BY abs(c.as_of_date - m.marker_date)) AS nth
  FROM m JOIN c ON c.feed_id = m.feed_id)
SELECT marker_id, feed_id, marker_date, label, max(total) FILTER (WHERE NOT later AND nth = 1) AS total,
       CAST(sum(change) FILTER (WHERE NOT later) AS DOUBLE) / nullif(count(change) FILTER (WHERE NOT later), 0) AS change_before,
       CAST(sum(change) FILTER (WHERE later) AS DOUBLE) / nullif(count(change) FILTER (WHERE later), 0) AS change_after
FROM r WHERE nth <= 4 GROUP BY marker_id, feed_id, marker_date, label"""

GROWTH_PHASES_SQL = f"""WITH {HISTORY_CTE},
c AS (SELECT *, row_number() OVER w AS rn, total - lag(total) OVER w AS change FROM loaded WINDOW w AS (PARTITION BY feed_id ORDER BY as_of_date)),
s AS (SELECT *, sign(sum(change) OVER (PARTITION BY feed_id ORDER BY rn ROWS 3 PRECEDING)) AS sgn FROM c),
t AS (SELECT *, CASE WHEN sgn IS DISTINCT FROM lag(sgn) OVER (PARTITION BY feed_id ORDER BY rn) THEN 1 ELSE 0 END AS turn FROM s WHERE rn > 1),
p AS (SELECT *, sum(turn) OVER (PARTITION BY feed_id ORDER BY rn) AS phase FROM t),
g AS (SELECT feed_id, phase, min(sgn) AS sgn, min(as_of_date) AS start_date, max(as_of_date) AS end_date, count(*) AS n_rows,
             min(rn) - 1 AS before, max(rn) AS last FROM p GROUP BY feed_id, phase)
SELECT g.feed_id, CAST(g.phase AS INT) AS phase, CASE g.sgn WHEN 1 THEN 'growth' WHEN -1 THEN 'decline' ELSE 'flat' END AS direction,
       g.start_date, g.end_date, g.n_rows, {", ".join(f"b.{c} - a.{c} AS {c}_change" for c in _VALUES)}
FROM g JOIN c a ON a.feed_id = g.feed_id AND a.rn = g.before JOIN c b ON b.feed_id = g.feed_id AND b.rn = g.last"""

RECONCILE_LONG_EXPORT_SQL = f"""WITH {HISTORY_CTE}, {LONG_TYPED_CTE},
cells AS (
  SELECT feed_id, as_of_date, replace(lower(trim(category)), ' ', '_') AS category, amount FROM lt WHERE as_of_date IS NOT NULL AND cat IS NOT NULL),
e AS (SELECT feed_id, as_of_date, category, count(*) AS n_rows, count(DISTINCT coalesce(CAST(amount AS VARCHAR), 'none')) AS n_amounts,
             min(amount) AS min_amount, max(amount) AS max_amount FROM cells GROUP BY ALL),
h AS ({" UNION ALL ".join(f"SELECT feed_id, as_of_date, '{c}' AS category, {c} AS stored_amount FROM history" for c in _VALUES)})
SELECT feed_id, as_of_date, category, status, n_rows, min_amount, max_amount, stored_amount FROM (
  SELECT e.*, h.stored_amount, CASE WHEN h.feed_id IS NULL THEN 'not_stored' WHEN n_amounts > 1 THEN 'conflict'
         WHEN min_amount IS DISTINCT FROM h.stored_amount THEN 'different' END AS status
  FROM e LEFT JOIN h USING (feed_id, as_of_date, category)) WHERE status IS NOT NULL"""
