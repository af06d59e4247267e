"""DuckDB SQL stating the expected result of the jobs, used to test them.

Each ``<JOB>_SQL`` constant is one query over the input tables registered as
views under their own names (pool_tapes, model_configs, rate_paths,
rate_curves, projection_runs, market_rates) and states what the job of that
name returns.  ``ALL`` maps job names to them.  Shared steps are written
once as CTE text.  Statistical jobs (approximate quantiles, the S-curve fit)
have no statement: their tests check properties instead.
"""

from __future__ import annotations

BOOK = "TIMESTAMP '2026-12-01 00:00:00'"
AGE_OK = "age IS NOT NULL AND age BETWEEN 0 AND 4294967295"
NORM_ISSUER = r"upper(regexp_replace(issuer, '^\s+|\s+$', '', 'g'))"


def smm_of(cpr: str) -> str:
    return f"(1e0 - pow(1e0 - ({cpr}), 1e0 / 12e0))"


def cpr_of(smm: str) -> str:
    return f"(1e0 - pow(1e0 - ({smm}), 12e0))"


def psa_cpr(speed: str, loan_month: str) -> str:
    return f"least(({speed} * 2e-3) * least({loan_month}, 30), 1e0)"


def scurve_cpr(inc: str, lm: str, fl="0.05", ce="0.45", mid="0.0075", k="400", season="30") -> str:
    fl, ce, mid, k, season = (f"CAST({v} AS DOUBLE)" for v in (fl, ce, mid, k, season))
    return (f"(least(({lm}) / greatest({season}, 1e0), 1e0) * ({fl} + ({ce} - {fl})"
            f" / (1e0 + exp(-{k} * (({inc}) - {mid})))))")


# Current record per pool-month.
RECORDS = rf"""
lines AS (
  SELECT DISTINCT pool_id, as_of, pool_code, issuer, product, age, original_term, balance, wac,
         note_rate, scheduled_principal, unscheduled_principal, received_at, file_name, line_no
  FROM pool_tapes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pool_id, as_of
                               ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY pool_id, as_of) AS n_deliveries
  FROM lines),
records AS (
  SELECT pool_id, as_of, upper(regexp_replace(pool_code, '\s', '', 'g')) AS pool_code,
         {NORM_ISSUER} AS issuer, product, age, original_term, balance, wac, note_rate,
         scheduled_principal, unscheduled_principal, received_at, file_name, line_no,
         n_deliveries
  FROM ranked WHERE rn = 1)"""

CONFORMED = RECORDS + """,
conformed AS (
  SELECT pool_id, as_of, issuer, age, coalesce(original_term, 360) AS original_term,
         coalesce(balance, 0e0) AS balance, coalesce(wac, 0e0) AS wac,
         coalesce(note_rate, 0e0) AS note_rate
  FROM records)"""

BATCH = CONFORMED + f""",
batch AS (SELECT * FROM conformed WHERE as_of = {BOOK} AND {AGE_OK})"""

SPEEDS = RECORDS + """,
speeds AS (
  SELECT *, CASE WHEN balance IS NOT NULL AND unscheduled_principal IS NOT NULL
                      AND balance + unscheduled_principal > 0
                 THEN unscheduled_principal / (balance + unscheduled_principal) END AS smm
  FROM records),
speeds2 AS (SELECT *, """ + cpr_of("smm") + """ AS cpr FROM speeds)"""

MONTHLY = """
survey AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rate_date ORDER BY published_at DESC) rn
                 FROM market_rates) WHERE rn = 1),
monthly AS (
  SELECT CAST(date_trunc('month', rate_date) AS TIMESTAMP) AS rate_month,
         avg(rate_30y) AS rate_30y, avg(rate_15y) AS rate_15y, count(*) AS n_weeks
  FROM survey WHERE rate_30y IS NOT NULL GROUP BY 1)"""

HISTORY = SPEEDS + "," + MONTHLY + """,
history AS (
  SELECT s.*, m.rate_30y AS market_rate, s.wac - m.rate_30y AS incentive
  FROM speeds2 s LEFT JOIN monthly m ON CAST(date_trunc('month', s.as_of) AS TIMESTAMP) = m.rate_month)"""

_STATUS = """CASE
  WHEN model_type = 'CONST_CPR' AND param IS NOT NULL AND NOT isnan(param) AND param >= 0 AND param <= 1 THEN 'OK'
  WHEN model_type = 'PSA' AND param IS NOT NULL AND NOT isnan(param) AND param >= 0 THEN 'OK'
  WHEN model_type = 'REFI_SCURVE' AND coalesce(isfinite(scurve_floor) AND isfinite(scurve_ceiling)
       AND isfinite(scurve_midpoint) AND isfinite(scurve_steepness)
       AND isfinite(scurve_seasoning_months), false)
       AND scurve_floor >= 0 AND scurve_floor <= scurve_ceiling AND scurve_ceiling <= 1
       AND scurve_steepness >= 0 THEN 'OK'
  ELSE 'INVALID_ARG' END"""

CFG = "model_type, param, scurve_floor, scurve_ceiling, scurve_midpoint, scurve_steepness, scurve_seasoning_months"

REGISTRY = rf"""
cfg AS (
  SELECT DISTINCT model_id, model_version,
         upper(regexp_replace(model_type, '^\s+|\s+$', '', 'g')) AS model_type, param,
         scurve_floor, scurve_ceiling, scurve_midpoint, scurve_steepness,
         scurve_seasoning_months, created_at, description
  FROM model_configs),
per AS (SELECT model_id, model_version, {CFG}, min(created_at) AS created_at
        FROM cfg GROUP BY ALL),
kk AS (SELECT model_id, model_version, min(created_at) AS first_at, count(*) AS n_configs
       FROM per GROUP BY 1, 2),
firsts AS (
  SELECT p.*, kk.n_configs,
         count(*) OVER (PARTITION BY p.model_id, p.model_version) AS n_first
  FROM per p JOIN kk ON p.model_id = kk.model_id AND p.model_version = kk.model_version
                    AND p.created_at = kk.first_at),
registry_all AS (
  SELECT DISTINCT model_id, model_version,
    CASE WHEN n_first > 1 THEN NULL ELSE model_type END AS model_type,
    CASE WHEN n_first > 1 THEN NULL ELSE param END AS param,
    CASE WHEN n_first > 1 THEN NULL ELSE scurve_floor END AS scurve_floor,
    CASE WHEN n_first > 1 THEN NULL ELSE scurve_ceiling END AS scurve_ceiling,
    CASE WHEN n_first > 1 THEN NULL ELSE scurve_midpoint END AS scurve_midpoint,
    CASE WHEN n_first > 1 THEN NULL ELSE scurve_steepness END AS scurve_steepness,
    CASE WHEN n_first > 1 THEN NULL ELSE scurve_seasoning_months END AS scurve_seasoning_months,
    CASE WHEN n_first > 1 THEN 'INVALID_ARG' ELSE {_STATUS} END AS status,
    n_configs - 1 AS conflicts
  FROM firsts),
registry AS (SELECT * FROM registry_all WHERE status = 'OK')"""


def long_rates_cte() -> str:
    return """
latest_curves AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY published_at DESC) rn
                 FROM rate_curves) WHERE rn = 1),
long_rates AS (
  SELECT DISTINCT scenario_id, t, mortgage_rate, 'rows' AS source FROM rate_paths
  UNION ALL
  SELECT scenario_id, CAST(unnest(generate_series(0, len(mortgage_rate) - 1)) AS INTEGER) AS t,
         unnest(mortgage_rate) AS mortgage_rate, 'array' AS source
  FROM latest_curves)"""


def check_cte(h: int, name: str = "chk") -> str:
    return f"""
{name}_pm AS (
  SELECT scenario_id, t,
         max(CASE WHEN mortgage_rate IS NULL OR isnan(mortgage_rate) THEN 1 ELSE 0 END) AS bad,
         count(DISTINCT mortgage_rate) AS nr
  FROM long_rates WHERE t >= 0 AND t < {h} GROUP BY 1, 2),
{name}_ps AS (
  SELECT scenario_id, count(*) AS n_months,
         max(CASE WHEN bad = 1 OR nr > 1 THEN 1 ELSE 0 END) AS inv
  FROM {name}_pm GROUP BY 1),
{name} AS (
  SELECT i.scenario_id, CAST(coalesce(ps.n_months, 0) AS BIGINT) AS n_months,
         CASE WHEN ps.inv = 1 THEN 'INVALID_ARG'
              WHEN coalesce(ps.n_months, 0) < {h} THEN 'SHORT_PATH' ELSE 'OK' END AS status
  FROM (SELECT DISTINCT scenario_id FROM long_rates) i LEFT JOIN {name}_ps ps USING (scenario_id))"""


def rates_cte(h: int, name: str = "rates") -> str:
    return check_cte(h, f"{name}_chk") + f""",
{name} AS (
  SELECT DISTINCT l.scenario_id, l.t, l.mortgage_rate FROM long_rates l
  JOIN {name}_chk c ON l.scenario_id = c.scenario_id AND c.status = 'OK'
  WHERE l.t >= 0 AND l.t < {h})"""


def grid(h: int, src: str = "batch") -> str:
    return f"""
grid AS (SELECT b.*, CAST(r.t AS INTEGER) AS t, b.age + r.t + 1 AS loan_month
         FROM {src} b, range(0, {h}) r(t))"""



TAPE_DEDUP_LATEST_SQL = f"WITH {RECORDS} SELECT * FROM records"

POOL_INGEST_SQL = f"WITH {CONFORMED} SELECT * FROM conformed"

POOL_VALIDATE_SQL = f"""WITH {CONFORMED}
SELECT pool_id, as_of, age, CASE WHEN {AGE_OK} THEN 'OK' ELSE 'INVALID_ARG' END AS status,
       CASE WHEN age IS NULL THEN 'age is missing'
            WHEN age < 0 THEN 'age is negative: ' || CAST(age AS VARCHAR)
            WHEN age > 4294967295 THEN 'age exceeds 4294967295: ' || CAST(age AS VARCHAR) END AS detail
FROM conformed"""

TAPE_FILE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM pool_tapes),
raw AS (SELECT file_name, count(*) AS n_rows, min(received_at) AS first_received_at,
               max(received_at) AS last_received_at FROM pool_tapes GROUP BY 1),
dd AS (SELECT file_name, count(*) AS n_distinct, count(DISTINCT pool_id) AS n_pools,
              CAST(sum(CASE WHEN age IS NULL OR age < 0 OR age > 4294967295 THEN 1 ELSE 0 END) AS BIGINT) AS n_invalid_age,
              sum(balance) AS balance FROM d GROUP BY 1)
SELECT raw.file_name, n_rows, n_distinct, n_pools, n_invalid_age, balance, first_received_at,
       last_received_at FROM raw JOIN dd USING (file_name)"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM pool_tapes)
SELECT {NORM_ISSUER} AS issuer, as_of, count(*) AS n_rows,
       CAST(sum(CASE WHEN received_at >= as_of + INTERVAL 2 MONTH THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(max(floor(epoch_us(received_at - as_of) / 86400000000e0)) AS BIGINT) AS max_delay_days
FROM d GROUP BY 1, 2"""

RESTATEMENT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM pool_tapes),
o AS (SELECT *, row_number() OVER (PARTITION BY pool_id, as_of ORDER BY received_at, file_name, line_no) AS r1,
             row_number() OVER (PARTITION BY pool_id, as_of ORDER BY received_at DESC, file_name DESC, line_no DESC) AS r2,
             count(*) OVER (PARTITION BY pool_id, as_of) AS n_versions FROM d)
SELECT f.pool_id, f.as_of, f.n_versions, f.received_at AS first_received_at,
       l.received_at AS last_received_at, f.balance AS balance_first, l.balance AS balance_last,
       l.balance - f.balance AS balance_change
FROM o f JOIN o l ON f.pool_id = l.pool_id AND f.as_of = l.as_of AND f.r1 = 1 AND l.r2 = 1
WHERE f.n_versions >= 2"""

POOL_CODE_CONFLICTS_SQL = r"""
WITH c AS (SELECT DISTINCT pool_id, upper(regexp_replace(pool_code, '\s', '', 'g')) AS code
           FROM pool_tapes WHERE pool_code IS NOT NULL)
SELECT pool_id, count(*) AS n_codes, list_sort(list(code)) AS codes
FROM c GROUP BY 1 HAVING count(*) >= 2"""

TAPE_MONTH_GAPS_SQL = f"""WITH {RECORDS},
span AS (SELECT pool_id, min(as_of) AS lo, max(as_of) AS hi FROM records GROUP BY 1),
cand AS (SELECT pool_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS TIMESTAMP) AS m
         FROM span)
SELECT c.pool_id, c.m AS missing_month FROM cand c
LEFT JOIN records r ON r.pool_id = c.pool_id AND r.as_of = c.m
WHERE r.pool_id IS NULL"""

AGE_SEQUENCE_BREAKS_SQL = f"""WITH {RECORDS},
p AS (SELECT pool_id, as_of, age,
             lag(as_of) OVER (PARTITION BY pool_id ORDER BY as_of) AS prev_as_of,
             lag(age) OVER (PARTITION BY pool_id ORDER BY as_of) AS prev_age FROM records)
SELECT pool_id, as_of, prev_as_of, age, prev_age FROM p
WHERE prev_as_of IS NOT NULL AND age IS NOT NULL AND prev_age IS NOT NULL
  AND age - prev_age <> (year(as_of) * 12 + month(as_of)) - (year(prev_as_of) * 12 + month(prev_as_of))"""

TAPE_INGEST_SQL = f"""WITH {CONFORMED}
SELECT as_of, issuer, CASE WHEN {AGE_OK} THEN 'OK' ELSE 'INVALID_ARG' END AS status,
       count(*) AS n_records, count(DISTINCT pool_id) AS n_pools, sum(balance) AS balance
FROM conformed GROUP BY 1, 2, 3"""

POOL_STATE = f"""WITH {RECORDS},
lastrec AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY as_of DESC) AS rk
                           FROM records) WHERE rk = 1),
span AS (SELECT pool_id, min(as_of) AS first_as_of, count(DISTINCT as_of) AS n_months
         FROM records GROUP BY 1)
SELECT l.pool_id, l.as_of, l.issuer, l.age, l.original_term, l.balance, l.wac, l.note_rate,
       s.first_as_of, s.n_months
FROM lastrec l JOIN span s USING (pool_id)"""
POOL_STATE_UPSERT_SQL = POOL_STATE
STREAM_POOL_STATE_SQL = POOL_STATE

MODEL_VALIDATE_SQL = rf"""
WITH cfg AS (
  SELECT DISTINCT model_id, model_version,
         upper(regexp_replace(model_type, '^\s+|\s+$', '', 'g')) AS model_type, param,
         scurve_floor, scurve_ceiling, scurve_midpoint, scurve_steepness,
         scurve_seasoning_months, created_at, description
  FROM model_configs)
SELECT model_id, model_version, model_type, param, created_at, {_STATUS} AS status,
  CASE WHEN {_STATUS} = 'OK' THEN NULL
       WHEN model_type IS NULL THEN 'model_type is missing'
       WHEN model_type NOT IN ('CONST_CPR', 'PSA', 'REFI_SCURVE') THEN 'unknown model_type ' || model_type
       WHEN model_type <> 'REFI_SCURVE' AND (param IS NULL OR isnan(param)) THEN 'param is null or NaN'
       WHEN model_type = 'CONST_CPR' THEN 'annual CPR must be in [0, 1]'
       WHEN model_type = 'PSA' THEN 'PSA speed must be >= 0'
       WHEN NOT coalesce(isfinite(scurve_floor) AND isfinite(scurve_ceiling) AND isfinite(scurve_midpoint)
                AND isfinite(scurve_steepness) AND isfinite(scurve_seasoning_months), false)
            THEN 'S-curve fields must be present and finite'
       ELSE 'S-curve needs 0 <= floor <= ceiling <= 1 and steepness >= 0' END AS detail
FROM cfg"""

MODEL_REGISTRY_LOAD_SQL = f"WITH {REGISTRY} SELECT * FROM registry_all"

FROZEN_VERSION_CONFLICTS_SQL = f"""WITH {REGISTRY},
nr AS (SELECT model_id, model_version, count(*) AS n_rows, min(created_at) AS standing_created_at
       FROM (SELECT DISTINCT * FROM model_configs) GROUP BY 1, 2)
SELECT kk.model_id, kk.model_version, kk.n_configs, nr.n_rows, nr.standing_created_at
FROM kk JOIN nr USING (model_id, model_version) WHERE kk.n_configs >= 2"""

LATEST = """
latest AS (SELECT model_id, max(model_version) AS latest_version,
                  arg_max(model_type, model_version) AS model_type, count(*) AS n_versions
           FROM registry GROUP BY 1)"""

MODEL_LATEST_VERSION_SQL = f"WITH {REGISTRY}, {LATEST} SELECT * FROM latest"

CPR_TO_SMM_SQL = f"""WITH {REGISTRY}
SELECT model_id, model_version, param AS cpr, {smm_of('param')} AS smm
FROM registry WHERE model_type = 'CONST_CPR'"""

SCENARIO_INGEST_SQL = f"WITH {long_rates_cte()} SELECT * FROM long_rates"

SCENARIO_CHECK_SQL = f"""WITH {long_rates_cte()}, {check_cte(360)}
SELECT * FROM chk
UNION ALL
SELECT DISTINCT scenario_id, CAST(0 AS BIGINT), 'UNSUPPORTED' FROM projection_runs
WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT scenario_id FROM long_rates)"""

SCENARIO_LOAD_SQL = rf"""WITH {long_rates_cte()}, {check_cte(360)},
st AS (SELECT scenario_id, min(source) AS source,
              count(DISTINCT CASE WHEN t >= 0 AND t < 360 THEN t END) AS n_months,
              min(CASE WHEN t >= 0 AND t < 360 AND NOT isnan(mortgage_rate) THEN mortgage_rate END) AS min_rate,
              max(CASE WHEN t >= 0 AND t < 360 AND NOT isnan(mortgage_rate) THEN mortgage_rate END) AS max_rate
       FROM long_rates GROUP BY 1),
sets AS (SELECT scenario_id, min(set_name) AS set_name FROM rate_paths GROUP BY 1)
SELECT st.scenario_id, st.source, sets.set_name,
       regexp_replace(lc.curve_name, '^\s+|\s+$', '', 'g') AS curve_name,
       st.n_months, st.min_rate, st.max_rate, chk.status
FROM st LEFT JOIN sets USING (scenario_id) LEFT JOIN latest_curves lc USING (scenario_id)
LEFT JOIN chk USING (scenario_id)"""

MONTH_GRID_SQL = f"WITH {BATCH}, {grid(360)} SELECT pool_id, t, loan_month FROM grid"

PROJECT_CONST_CPR_SQL = f"""WITH {BATCH}, {grid(360)}
SELECT pool_id, t, {smm_of('0.06e0')} AS smm, 0.06e0 AS cpr FROM grid"""

PROJECT_PSA_SQL = f"""WITH {BATCH}, {grid(360)},
g AS (SELECT pool_id, t, loan_month, {psa_cpr('1.5e0', 'loan_month')} AS cpr FROM grid)
SELECT pool_id, t, loan_month, {smm_of('cpr')} AS smm, cpr FROM g"""

SEASONING_RAMP_SQL = f"""WITH {BATCH}, {grid(360)}
SELECT pool_id, t, loan_month, least(loan_month / greatest(30e0, 1e0), 1e0) AS season FROM grid"""

PSA_PROJECTION_RUN_SQL = f"""WITH {BATCH}, {grid(12)},
g AS (SELECT pool_id, t, loan_month, {psa_cpr('1.5e0', 'loan_month')} AS cpr FROM grid)
SELECT pool_id, t, loan_month, {smm_of('cpr')} AS smm, cpr, 'psa150' AS model_id,
       CAST(2 AS BIGINT) AS model_version FROM g"""

REFI_INCENTIVE_SQL = f"""WITH {BATCH}, {long_rates_cte()}, {rates_cte(12)}, {grid(12)}
SELECT g.pool_id, r.scenario_id, g.t, r.mortgage_rate, g.wac - r.mortgage_rate AS incentive
FROM grid g JOIN rates r ON g.t = r.t"""

PROJECT_REFI_SCURVE_SQL = f"""WITH {BATCH}, {long_rates_cte()}, {rates_cte(12)}, {grid(12)},
x AS (SELECT g.pool_id, r.scenario_id, g.t, g.wac - r.mortgage_rate AS incentive,
             {scurve_cpr('g.wac - r.mortgage_rate', 'g.loan_month')} AS cpr
      FROM grid g JOIN rates r ON g.t = r.t)
SELECT pool_id, scenario_id, t, incentive, {smm_of('cpr')} AS smm, cpr FROM x"""

_MODELS = f"""WITH {BATCH}, {REGISTRY}, {long_rates_cte()}, {rates_cte(12)}, {grid(12)},
free AS (
  SELECT m.model_id, m.model_version, m.model_type, CAST(NULL AS BIGINT) AS scenario_id, g.pool_id,
         g.t, g.balance, g.issuer,
         CASE WHEN m.model_type = 'CONST_CPR' THEN m.param
              ELSE {psa_cpr('m.param', 'g.loan_month')} END AS cpr
  FROM grid g CROSS JOIN registry m WHERE m.model_type IN ('CONST_CPR', 'PSA')),
refi AS (
  SELECT m.model_id, m.model_version, m.model_type, r.scenario_id, g.pool_id, g.t, g.balance, g.issuer,
         {scurve_cpr('g.wac - r.mortgage_rate', 'g.loan_month', 'm.scurve_floor', 'm.scurve_ceiling',
                     'm.scurve_midpoint', 'm.scurve_steepness', 'm.scurve_seasoning_months')} AS cpr
  FROM grid g JOIN rates r ON g.t = r.t CROSS JOIN registry m WHERE m.model_type = 'REFI_SCURVE'),
res AS (SELECT *, {smm_of('cpr')} AS smm FROM (SELECT * FROM free UNION ALL SELECT * FROM refi))"""

PROJECT_MODELS_SQL = _MODELS + """
SELECT model_id, model_version, model_type, scenario_id, pool_id, t, smm, cpr FROM res"""

AUDIT_STAMP_SQL = _MODELS + """
SELECT model_id, model_version, scenario_id, count(*) AS n_rows, count(DISTINCT pool_id) AS n_pools,
       max(t) AS max_t FROM res GROUP BY 1, 2, 3"""


def weighted(keys: str, src: str) -> str:
    return f"""
SELECT {keys}, count(*) AS n_pools,
       CASE WHEN sum(balance) <> 0 THEN sum(balance * smm) / sum(balance) END AS smm_avg,
       {cpr_of('CASE WHEN sum(balance) <> 0 THEN sum(balance * smm) / sum(balance) END')} AS cpr
FROM {src} GROUP BY ALL"""


MODEL_BOOK_PROJECTION_SQL = _MODELS + weighted("model_id, model_version, scenario_id, t", "res")

OBSERVED_SPEEDS_SQL = f"WITH {SPEEDS} SELECT pool_id, as_of, issuer, age, smm, cpr FROM speeds2"

OBSERVED_CPR_ROLLING_SQL = f"""WITH {SPEEDS},
s AS (SELECT *, year(as_of) * 12 + month(as_of) AS m FROM speeds2)
SELECT pool_id, as_of, {cpr_of('smm')} AS cpr_1m,
  CASE WHEN count(smm) OVER w3 = 3 THEN 1e0 - pow(product(1e0 - smm) OVER w3, 4e0) END AS cpr_3m,
  CASE WHEN count(smm) OVER w12 = 12 THEN 1e0 - pow(product(1e0 - smm) OVER w12, 1e0) END AS cpr_12m
FROM s
WINDOW w3 AS (PARTITION BY pool_id ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW),
       w12 AS (PARTITION BY pool_id ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"""

_SPEED_AGG = """
       CASE WHEN sum(CASE WHEN balance IS NOT NULL AND unscheduled_principal IS NOT NULL
                          THEN balance + unscheduled_principal END) > 0
            THEN sum(CASE WHEN balance IS NOT NULL AND unscheduled_principal IS NOT NULL
                          THEN unscheduled_principal END)
                 / sum(CASE WHEN balance IS NOT NULL AND unscheduled_principal IS NOT NULL
                            THEN balance + unscheduled_principal END) END AS smm"""

ISSUER_SPEED_SUMMARY_SQL = f"""WITH {RECORDS},
a AS (SELECT issuer, as_of, count(*) AS n_pools, coalesce(sum(balance), 0e0) AS balance, {_SPEED_AGG}
      FROM records GROUP BY 1, 2)
SELECT *, {cpr_of('smm')} AS cpr FROM a"""

PSA_EQUIVALENT_SPEED_SQL = f"""WITH {SPEEDS}
SELECT pool_id, as_of, age, cpr, cpr / (2e-3 * least(age, 30)) AS psa_speed FROM speeds2
WHERE cpr IS NOT NULL AND age BETWEEN 1 AND 4294967295"""

FITTED_PSA_SPEED_SQL = f"""WITH {SPEEDS},
p AS (SELECT *, 2e-3 * least(age, 30) AS b FROM speeds2
      WHERE cpr IS NOT NULL AND age BETWEEN 1 AND 4294967295)
SELECT pool_id, sum(b * cpr) / sum(b * b) AS speed, count(*) AS n_months, min(as_of) AS first_as_of,
       max(as_of) AS last_as_of FROM p GROUP BY 1"""

COUPON_VINTAGE_COHORTS_SQL = f"""WITH {RECORDS},
r AS (SELECT *, round(note_rate * 200e0) / 200e0 AS coupon,
             CAST(floor(((year(as_of) * 12 + month(as_of) - 1) - age) / 12e0) AS INTEGER) AS vintage
      FROM records WHERE note_rate IS NOT NULL AND {AGE_OK}),
a AS (SELECT product, coupon, vintage, as_of, count(*) AS n_pools, sum(balance) AS balance, {_SPEED_AGG}
      FROM r GROUP BY 1, 2, 3, 4)
SELECT *, {cpr_of('smm')} AS cpr FROM a"""

TOP_FAST_POOLS_SQL = f"""WITH {SPEEDS},
s AS (SELECT *, year(as_of) * 12 + month(as_of) AS m FROM speeds2),
roll AS (
  SELECT pool_id, as_of, issuer,
    CASE WHEN count(smm) OVER w3 = 3 THEN 1e0 - pow(product(1e0 - smm) OVER w3, 4e0) END AS cpr_3m
  FROM s WINDOW w3 AS (PARTITION BY pool_id ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT issuer, CAST(rank_no AS INTEGER) AS rank_no, pool_id, cpr_3m FROM (
  SELECT issuer, pool_id, cpr_3m,
         row_number() OVER (PARTITION BY issuer ORDER BY cpr_3m DESC, pool_id) AS rank_no
  FROM roll WHERE as_of = {BOOK} AND cpr_3m IS NOT NULL) WHERE rank_no <= 10"""

MARKET_RATE_MONTHLY_SQL = f"WITH {MONTHLY} SELECT * FROM monthly"

REFI_INCENTIVE_HISTORY_SQL = f"""WITH {HISTORY}
SELECT pool_id, as_of, wac, market_rate, incentive FROM history"""

_BUCKET = "CAST(floor(round(incentive * 10000e0, 6) / 25e0) * 25 AS INTEGER)"

EMPIRICAL_SCURVE_SQL = f"""WITH {HISTORY},
a AS (SELECT {_BUCKET} AS bucket_bp, count(*) AS n_records, {_SPEED_AGG}
      FROM history WHERE incentive IS NOT NULL AND age BETWEEN 30 AND 4294967295 GROUP BY 1)
SELECT *, {cpr_of('smm')} AS cpr FROM a"""

INCENTIVE_BUCKETS_SQL = f"""WITH {BATCH}, {MONTHLY},
x AS (SELECT b.*, b.wac - m.rate_30y AS incentive FROM batch b
      LEFT JOIN monthly m ON m.rate_month = CAST(date_trunc('month', b.as_of) AS TIMESTAMP))
SELECT {_BUCKET} AS bucket_bp, count(*) AS n_pools, sum(balance) AS balance FROM x GROUP BY 1"""

MODEL_BACKTEST_SQL = f"""WITH {HISTORY},
r AS (SELECT *, balance + unscheduled_principal AS w,
             {smm_of(scurve_cpr('incentive', 'age'))} AS pred
      FROM history WHERE incentive IS NOT NULL AND {AGE_OK} AND balance IS NOT NULL
        AND unscheduled_principal IS NOT NULL AND balance + unscheduled_principal > 0)
SELECT issuer, as_of, count(*) AS n_records, sum(unscheduled_principal) / sum(w) AS observed_smm,
       sum(w * pred) / sum(w) AS predicted_smm,
       sum(w * pred) / sum(w) - sum(unscheduled_principal) / sum(w) AS error
FROM r GROUP BY 1, 2"""

_CASHFLOWS = f"""WITH RECURSIVE {BATCH},
cf(pool_id, issuer, t, n, r, note_rate, age, b) AS (
  SELECT pool_id, issuer, 0, original_term - age, wac / 12e0, note_rate, age, balance
  FROM batch WHERE original_term - age > 0
  UNION ALL
  SELECT pool_id, issuer, t + 1, n, r, note_rate, age,
         (b - (CASE WHEN r = 0 THEN b / (n - t) ELSE b * r / (pow(1e0 + r, n - t) - 1e0) END))
         * (1e0 - {smm_of(psa_cpr('1e0', 'age + t + 1'))})
  FROM cf WHERE t + 1 < n),
flows AS (
  SELECT pool_id, issuer, CAST(t AS INTEGER) AS t, b AS opening_balance,
         CASE WHEN r = 0 THEN b / (n - t) ELSE b * r / (pow(1e0 + r, n - t) - 1e0) END AS scheduled_principal,
         {smm_of(psa_cpr('1e0', 'age + t + 1'))} AS smm, b * note_rate / 12e0 AS interest, n
  FROM cf),
flows2 AS (
  SELECT *, smm * (opening_balance - scheduled_principal) AS prepaid_principal,
         CASE WHEN t = n - 1 THEN 0e0
              ELSE opening_balance - scheduled_principal - smm * (opening_balance - scheduled_principal) END
           AS closing_balance
  FROM flows)"""

PROJECTED_CASHFLOWS_SQL = _CASHFLOWS + """
SELECT pool_id, t, opening_balance, scheduled_principal, prepaid_principal, interest, closing_balance
FROM flows2"""

WEIGHTED_AVERAGE_LIFE_SQL = _CASHFLOWS + """
SELECT pool_id, sum((t + 1) * (scheduled_principal + prepaid_principal))
                / sum(scheduled_principal + prepaid_principal) / 12e0 AS wal_years,
       count(*) AS n_months
FROM flows2 GROUP BY 1 HAVING sum(scheduled_principal + prepaid_principal) > 0"""

BALANCE_RUNOFF_BY_ISSUER_SQL = _CASHFLOWS + """
SELECT issuer, t, count(*) AS n_pools, sum(opening_balance) AS opening_balance,
       sum(scheduled_principal) AS scheduled_principal, sum(prepaid_principal) AS prepaid_principal,
       sum(interest) AS interest, sum(closing_balance) AS closing_balance
FROM flows2 GROUP BY 1, 2"""

SCENARIO_AVERAGE_SPEEDS_SQL = f"""WITH {BATCH}, {long_rates_cte()}, {rates_cte(60)}, {grid(60)},
sets AS (SELECT DISTINCT scenario_id, set_name FROM rate_paths),
x AS (SELECT s.set_name, g.pool_id, g.t,
             {smm_of(scurve_cpr('g.wac - r.mortgage_rate', 'g.loan_month'))} AS smm
      FROM grid g JOIN rates r ON g.t = r.t JOIN sets s ON s.scenario_id = r.scenario_id),
a AS (SELECT set_name, pool_id, t, count(*) AS n_scenarios, avg(smm) AS smm_mean FROM x GROUP BY 1, 2, 3)
SELECT *, {cpr_of('smm_mean')} AS cpr FROM a"""

RATE_SHOCK_SENSITIVITY_SQL = f"""WITH {BATCH}, {MONTHLY}, {grid(12)},
base AS (SELECT rate_30y FROM monthly WHERE rate_month = {BOOK}),
shocks AS (SELECT unnest([-200, -100, 0, 100, 200]) AS shock_bp),
x AS (SELECT g.pool_id, s.shock_bp,
             {smm_of(scurve_cpr('g.wac - (b.rate_30y + s.shock_bp / 10000e0)', 'g.loan_month'))} AS smm
      FROM grid g CROSS JOIN base b CROSS JOIN shocks s)
SELECT pool_id, CAST(shock_bp AS INTEGER) AS shock_bp, 1e0 - product(1e0 - smm) AS cpr_12m
FROM x GROUP BY 1, 2"""

PORTFOLIO_SPEED_CURVE_SQL = f"""WITH {BATCH}, {grid(360)},
x AS (SELECT t, balance, {smm_of(psa_cpr('1e0', 'loan_month'))} AS smm FROM grid)
""" + weighted("t", "x")

ISSUER_PROJECTED_SPEEDS_SQL = f"""WITH {BATCH}, {long_rates_cte()}, {rates_cte(12)}, {grid(12)},
x AS (SELECT g.issuer, r.scenario_id, g.t, g.balance,
             {smm_of(scurve_cpr('g.wac - r.mortgage_rate', 'g.loan_month'))} AS smm
      FROM grid g JOIN rates r ON g.t = r.t)
""" + weighted("issuer, scenario_id, t", "x")

MODEL_VERSION_REGRESSION_SQL = f"""WITH {BATCH}, {REGISTRY}, {grid(12)},
free AS (SELECT * FROM registry WHERE model_type IN ('CONST_CPR', 'PSA')),
pairs AS (SELECT * FROM (
  SELECT model_id, model_version AS old_version, model_type AS old_type, param AS old_param,
         lead(model_version) OVER (PARTITION BY model_id ORDER BY model_version) AS new_version,
         lead(model_type) OVER (PARTITION BY model_id ORDER BY model_version) AS new_type,
         lead(param) OVER (PARTITION BY model_id ORDER BY model_version) AS new_param
  FROM free) WHERE new_version IS NOT NULL),
cells AS (
  SELECT p.model_id, p.old_version, p.new_version,
         abs({smm_of("CASE WHEN p.new_type = 'CONST_CPR' THEN p.new_param ELSE " + psa_cpr('p.new_param', 'g.loan_month') + " END")}
             - {smm_of("CASE WHEN p.old_type = 'CONST_CPR' THEN p.old_param ELSE " + psa_cpr('p.old_param', 'g.loan_month') + " END")}) AS d
  FROM pairs p CROSS JOIN grid g)
SELECT p.model_id, p.old_version, p.new_version, count(c.d) AS n_cells,
       CAST(coalesce(sum(CASE WHEN c.d > 1e-12 THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_diff,
       max(c.d) AS max_abs_diff
FROM pairs p LEFT JOIN cells c USING (model_id, old_version, new_version)
GROUP BY 1, 2, 3"""

_RUNS = f"""{REGISTRY}, {LATEST}, {long_rates_cte()},
runs AS (SELECT DISTINCT * FROM projection_runs),
res AS (SELECT r.*, coalesce(r.model_version, l.latest_version) AS v FROM runs r
        LEFT JOIN latest l USING (model_id)),
kk2 AS (SELECT res.*, g.model_version AS resolved_version, g.model_type AS mtype
        FROM res LEFT JOIN registry g ON g.model_id = res.model_id AND g.model_version = res.v),
cov_pm AS (
  SELECT k.run_id, l.t,
         max(CASE WHEN l.mortgage_rate IS NULL OR isnan(l.mortgage_rate) THEN 1 ELSE 0 END) AS bad,
         count(DISTINCT l.mortgage_rate) AS nr
  FROM kk2 k JOIN long_rates l ON l.scenario_id = k.scenario_id
  WHERE k.mtype = 'REFI_SCURVE' AND k.horizon > 0 AND l.t >= 0 AND l.t < k.horizon GROUP BY 1, 2),
cov AS (SELECT run_id, count(*) AS n_months, max(CASE WHEN bad = 1 OR nr > 1 THEN 1 ELSE 0 END) AS inv
        FROM cov_pm GROUP BY 1),
validated AS (
  SELECT k.run_id, k.as_of, k.issuer, k.model_id, k.scenario_id, k.horizon, k.resolved_version,
         k.mtype AS model_type,
    CASE WHEN k.horizon IS NULL OR k.horizon <= 0 THEN 'INVALID_ARG'
         WHEN k.mtype IS NULL THEN 'INVALID_ARG'
         WHEN k.mtype = 'REFI_SCURVE' AND k.scenario_id IS NULL THEN 'UNSUPPORTED'
         WHEN k.mtype = 'REFI_SCURVE' AND k.scenario_id NOT IN (SELECT scenario_id FROM long_rates) THEN 'UNSUPPORTED'
         WHEN k.mtype = 'REFI_SCURVE' AND c.inv = 1 THEN 'INVALID_ARG'
         WHEN k.mtype = 'REFI_SCURVE' AND coalesce(c.n_months, 0) < k.horizon THEN 'SHORT_PATH'
         ELSE 'OK' END AS status,
    CASE WHEN k.horizon IS NULL OR k.horizon <= 0 THEN 'horizon must be > 0'
         WHEN k.mtype IS NULL THEN 'no valid registered model for this id and version'
         WHEN k.mtype = 'REFI_SCURVE' AND k.scenario_id IS NULL THEN 'rate-driven model needs a scenario'
         WHEN k.mtype = 'REFI_SCURVE' AND k.scenario_id NOT IN (SELECT scenario_id FROM long_rates) THEN 'scenario not found'
         WHEN k.mtype = 'REFI_SCURVE' AND c.inv = 1 THEN 'scenario has null, NaN or conflicting rates'
         WHEN k.mtype = 'REFI_SCURVE' AND coalesce(c.n_months, 0) < k.horizon THEN 'scenario path shorter than horizon'
         END AS detail
  FROM kk2 k LEFT JOIN cov c USING (run_id))"""

RUN_REQUEST_VALIDATE_SQL = f"""WITH {_RUNS}
SELECT run_id, status, detail, resolved_version, model_type FROM validated"""

RUN_REQUESTS_EXECUTE_SQL = f"""WITH {CONFORMED}, {_RUNS},
ok AS (SELECT v.*, g.param, g.scurve_floor, g.scurve_ceiling, g.scurve_midpoint, g.scurve_steepness,
              g.scurve_seasoning_months
       FROM validated v JOIN registry g ON g.model_id = v.model_id AND g.model_version = v.resolved_version
       WHERE v.status = 'OK'),
pr AS (SELECT o.run_id, o.horizon, o.model_type, o.param, o.scurve_floor, o.scurve_ceiling,
              o.scurve_midpoint, o.scurve_steepness, o.scurve_seasoning_months,
              CASE WHEN o.model_type = 'REFI_SCURVE' THEN o.scenario_id END AS sid,
              c.pool_id, c.age, c.balance, c.wac
       FROM ok o JOIN conformed c ON c.as_of = o.as_of
        AND c.age IS NOT NULL AND c.age BETWEEN 0 AND 4294967295
       WHERE o.issuer IS NULL OR c.issuer = upper(regexp_replace(o.issuer, '^\\s+|\\s+$', '', 'g'))),
g AS (SELECT pr.*, CAST(r.t AS INTEGER) AS t, pr.age + r.t + 1 AS lm FROM pr, range(0, pr.horizon) r(t)),
x AS (SELECT g.run_id, g.t, g.balance,
             CASE WHEN g.model_type = 'CONST_CPR' THEN g.param
                  WHEN g.model_type = 'PSA' THEN {psa_cpr('g.param', 'g.lm')}
                  ELSE {scurve_cpr('g.wac - l.mortgage_rate', 'g.lm', 'g.scurve_floor', 'g.scurve_ceiling',
                                   'g.scurve_midpoint', 'g.scurve_steepness', 'g.scurve_seasoning_months')}
             END AS cpr
      FROM g LEFT JOIN (SELECT DISTINCT scenario_id, t, mortgage_rate FROM long_rates) l
        ON l.scenario_id = g.sid AND l.t = g.t),
y AS (SELECT run_id, t, balance, {smm_of('cpr')} AS smm FROM x)
""" + weighted("run_id, t", "y")

TAPE_STREAM_INGEST_SQL = f"""WITH {RECORDS}
SELECT pool_id, as_of, issuer, age, coalesce(original_term, 360) AS original_term,
       coalesce(balance, 0e0) AS balance, coalesce(wac, 0e0) AS wac,
       coalesce(note_rate, 0e0) AS note_rate, received_at,
       CASE WHEN {AGE_OK} THEN 'OK' ELSE 'INVALID_ARG' END AS status
FROM records"""

TAPE_STREAM_PROJECTION_SQL = POOL_STATE.replace("WITH ", "WITH st AS (WITH ", 1) + f"""),
c AS (SELECT pool_id, as_of, age FROM st WHERE {AGE_OK}),
g AS (SELECT c.pool_id, c.as_of, CAST(r.t AS INTEGER) AS t, c.age + r.t + 1 AS loan_month
      FROM c, range(0, 12) r(t)),
x AS (SELECT *, {psa_cpr('1e0', 'loan_month')} AS cpr FROM g)
SELECT pool_id, as_of, t, loan_month, {smm_of('cpr')} AS smm, cpr FROM x"""

STREAM_ISSUER_SPEED_WINDOW_SQL = ISSUER_SPEED_SUMMARY_SQL.replace(
    "FROM pool_tapes)", "FROM pool_tapes WHERE received_at < as_of + INTERVAL 4 MONTH)", 1)

EMPIRICAL_SEASONING_CURVE_SQL = f"""WITH {RECORDS},
a AS (SELECT age, count(*) AS n_records, {_SPEED_AGG}
      FROM records WHERE age >= 1 GROUP BY 1),
b AS (SELECT *, {cpr_of('smm')} AS cpr FROM a)
SELECT age, n_records, smm, cpr, cpr / (2e-3 * least(age, 30)) AS psa_speed FROM b"""

SCENARIO_BALANCE_RUNOFF_SQL = f"""WITH RECURSIVE {BATCH}, {long_rates_cte()}, {rates_cte(360)},
cf(pool_id, scenario_id, t, n, r, note_rate, age, wac, b) AS (
  SELECT b.pool_id, s.scenario_id, 0, b.original_term - b.age, b.wac / 12e0, b.note_rate, b.age,
         b.wac, b.balance
  FROM batch b CROSS JOIN (SELECT DISTINCT scenario_id FROM rates) s
  WHERE b.original_term - b.age > 0
  UNION ALL
  SELECT cf.pool_id, cf.scenario_id, cf.t + 1, n, r, note_rate, age, wac,
         (b - (CASE WHEN r = 0 THEN b / (n - cf.t) ELSE b * r / (pow(1e0 + r, n - cf.t) - 1e0) END))
         * (1e0 - {smm_of(scurve_cpr('cf.wac - x.mortgage_rate', 'cf.age + cf.t + 1'))})
  FROM cf JOIN rates x ON x.scenario_id = cf.scenario_id AND x.t = cf.t
  WHERE cf.t + 1 < n AND cf.t + 1 < 360),
flows AS (
  SELECT cf.pool_id, cf.scenario_id, CAST(cf.t AS INTEGER) AS t, b AS opening_balance,
         CASE WHEN r = 0 THEN b / (n - cf.t) ELSE b * r / (pow(1e0 + r, n - cf.t) - 1e0) END AS sched,
         {smm_of(scurve_cpr('cf.wac - x.mortgage_rate', 'cf.age + cf.t + 1'))} AS smm,
         b * note_rate / 12e0 AS interest, n
  FROM cf JOIN rates x ON x.scenario_id = cf.scenario_id AND x.t = cf.t),
flows2 AS (
  SELECT *, smm * (opening_balance - sched) AS prepaid,
         CASE WHEN t = n - 1 THEN 0e0 ELSE opening_balance - sched - smm * (opening_balance - sched) END AS closing
  FROM flows)
SELECT scenario_id, t, count(*) AS n_pools, sum(opening_balance) AS opening_balance,
       sum(sched) AS scheduled_principal, sum(prepaid) AS prepaid_principal, sum(interest) AS interest,
       sum(closing) AS closing_balance,
       sum(CASE WHEN t = 359 AND n > 360 THEN closing ELSE 0e0 END) AS balance_left
FROM flows2 GROUP BY 1, 2"""

TAPE_BALANCE_BREAKS_SQL = f"""WITH {RECORDS},
gaps AS (
  SELECT b.pool_id, b.as_of, a.balance AS prev_balance, b.balance,
         round(b.balance - (a.balance - b.scheduled_principal - b.unscheduled_principal), 2) AS gap
  FROM records a JOIN records b ON a.pool_id = b.pool_id AND b.as_of = a.as_of + INTERVAL 1 MONTH)
SELECT * FROM gaps WHERE gap > 1 OR gap < -1"""

POOL_SURVIVAL_CURVES_SQL = f"""WITH {RECORDS},
m AS (SELECT *, year(as_of) * 12 + month(as_of) - 1 AS mi FROM records),
votes AS (SELECT pool_id, mi - age AS origin, count(*) AS n FROM m WHERE {AGE_OK} GROUP BY 1, 2),
origins AS (SELECT pool_id, origin FROM votes
            QUALIFY row_number() OVER (PARTITION BY pool_id ORDER BY n DESC, origin) = 1),
lives AS (
  SELECT pool_id, arg_max(struct_pack(product := product, paid := coalesce(balance = 0, false)), mi) AS last,
         min(mi) AS a, max(mi) AS b
  FROM m GROUP BY 1),
months AS (
  SELECT last.product AS product, CAST(floor(origin / 12) AS INTEGER) AS vintage, r.mi - origin AS age,
         last.paid AND r.mi = b AS paid_off
  FROM lives JOIN origins USING (pool_id), LATERAL (SELECT unnest(range(a, b + 1)) AS mi) r),
ages AS (SELECT product, vintage, age, count(*) AS n_at_risk, count(*) FILTER (paid_off) AS n_paid_off
         FROM months GROUP BY 1, 2, 3)
SELECT *, product(1 - n_paid_off / n_at_risk) OVER (PARTITION BY product, vintage ORDER BY age) AS survival
FROM ages"""

DELIVERY_COMPLETION_SQL = f"""WITH {RECORDS},
d AS (SELECT *, year(as_of) * 12 + month(as_of) AS m,
             greatest(0, (year(received_at) - year(as_of)) * 12 + month(received_at) - month(as_of)) AS delay,
             year(received_at) * 12 + month(received_at) AS arrived FROM lines),
top AS (SELECT max(delay) AS longest, max(greatest(m, arrived)) AS latest FROM d),
known AS (
  SELECT x.delay AS by_delay, d.* FROM d, top, LATERAL (SELECT unnest(range(0, longest + 1)) AS delay) x
  WHERE d.delay <= x.delay
  QUALIFY row_number() OVER (PARTITION BY pool_id, as_of, x.delay
                             ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1),
c AS (SELECT as_of, m, by_delay, count(*) AS n, coalesce(sum(balance), 0) AS b,
             coalesce(sum(unscheduled_principal), 0) AS u FROM known GROUP BY 1, 2, 3),
f AS (SELECT s.delay AS k,
             coalesce(sum(n) FILTER (by_delay = s.delay + 1) / nullif(sum(n) FILTER (by_delay = s.delay), 0), 1) AS fn,
             coalesce(sum(b) FILTER (by_delay = s.delay + 1) / nullif(sum(b) FILTER (by_delay = s.delay), 0), 1) AS fb,
             coalesce(sum(u) FILTER (by_delay = s.delay + 1) / nullif(sum(u) FILTER (by_delay = s.delay), 0), 1) AS fu
      FROM top, LATERAL (SELECT unnest(range(0, longest)) AS delay) s JOIN c ON c.m + s.delay + 1 <= latest
      GROUP BY 1)
SELECT as_of, n AS n_pools, b AS balance, u AS prepaid,
       n * coalesce((SELECT product(fn) FROM f WHERE k >= latest - m), 1) AS n_pools_final,
       b * coalesce((SELECT product(fb) FROM f WHERE k >= latest - m), 1) AS balance_final,
       u * coalesce((SELECT product(fu) FROM f WHERE k >= latest - m), 1) AS prepaid_final
FROM c, top WHERE by_delay = longest"""


# Job name -> SQL stating its result.
ALL: dict[str, str] = {
    "tape_dedup_latest": TAPE_DEDUP_LATEST_SQL,
    "pool_ingest": POOL_INGEST_SQL,
    "pool_validate": POOL_VALIDATE_SQL,
    "tape_file_summary": TAPE_FILE_SUMMARY_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "restatement_changes": RESTATEMENT_CHANGES_SQL,
    "pool_code_conflicts": POOL_CODE_CONFLICTS_SQL,
    "tape_month_gaps": TAPE_MONTH_GAPS_SQL,
    "age_sequence_breaks": AGE_SEQUENCE_BREAKS_SQL,
    "tape_ingest": TAPE_INGEST_SQL,
    "pool_state_upsert": POOL_STATE_UPSERT_SQL,
    "stream_pool_state": STREAM_POOL_STATE_SQL,
    "model_validate": MODEL_VALIDATE_SQL,
    "model_registry_load": MODEL_REGISTRY_LOAD_SQL,
    "frozen_version_conflicts": FROZEN_VERSION_CONFLICTS_SQL,
    "model_latest_version": MODEL_LATEST_VERSION_SQL,
    "cpr_to_smm": CPR_TO_SMM_SQL,
    "scenario_ingest": SCENARIO_INGEST_SQL,
    "scenario_check": SCENARIO_CHECK_SQL,
    "scenario_load": SCENARIO_LOAD_SQL,
    "month_grid": MONTH_GRID_SQL,
    "project_const_cpr": PROJECT_CONST_CPR_SQL,
    "project_psa": PROJECT_PSA_SQL,
    "seasoning_ramp": SEASONING_RAMP_SQL,
    "psa_projection_run": PSA_PROJECTION_RUN_SQL,
    "refi_incentive": REFI_INCENTIVE_SQL,
    "project_refi_scurve": PROJECT_REFI_SCURVE_SQL,
    "project_models": PROJECT_MODELS_SQL,
    "audit_stamp": AUDIT_STAMP_SQL,
    "model_book_projection": MODEL_BOOK_PROJECTION_SQL,
    "observed_speeds": OBSERVED_SPEEDS_SQL,
    "observed_cpr_rolling": OBSERVED_CPR_ROLLING_SQL,
    "issuer_speed_summary": ISSUER_SPEED_SUMMARY_SQL,
    "psa_equivalent_speed": PSA_EQUIVALENT_SPEED_SQL,
    "fitted_psa_speed": FITTED_PSA_SPEED_SQL,
    "coupon_vintage_cohorts": COUPON_VINTAGE_COHORTS_SQL,
    "top_fast_pools": TOP_FAST_POOLS_SQL,
    "market_rate_monthly": MARKET_RATE_MONTHLY_SQL,
    "refi_incentive_history": REFI_INCENTIVE_HISTORY_SQL,
    "empirical_scurve": EMPIRICAL_SCURVE_SQL,
    "incentive_buckets": INCENTIVE_BUCKETS_SQL,
    "model_backtest": MODEL_BACKTEST_SQL,
    "scenario_average_speeds": SCENARIO_AVERAGE_SPEEDS_SQL,
    "rate_shock_sensitivity": RATE_SHOCK_SENSITIVITY_SQL,
    "portfolio_speed_curve": PORTFOLIO_SPEED_CURVE_SQL,
    "issuer_projected_speeds": ISSUER_PROJECTED_SPEEDS_SQL,
    "model_version_regression": MODEL_VERSION_REGRESSION_SQL,
    "tape_stream_ingest": TAPE_STREAM_INGEST_SQL,
    "tape_stream_projection": TAPE_STREAM_PROJECTION_SQL,
    "stream_issuer_speed_window": STREAM_ISSUER_SPEED_WINDOW_SQL,
    "empirical_seasoning_curve": EMPIRICAL_SEASONING_CURVE_SQL,
    "tape_balance_breaks": TAPE_BALANCE_BREAKS_SQL,
    "pool_survival_curves": POOL_SURVIVAL_CURVES_SQL,
    "delivery_completion": DELIVERY_COMPLETION_SQL,
}
