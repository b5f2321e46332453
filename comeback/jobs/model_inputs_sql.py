"""DuckDB reference queries for the model-input jobs.

The input features depend on the data, so these queries use long format: one row per pair and feature.
"""

from comeback.jobs.feature_tables_sql import FEATURE_TABLE
from comeback.operators.transforms import BINNED_FEATURES, LOG_FEATURES
from comeback.plans.feature_table import ALL_FEATURES

_RAW_FEATURES = ["age_range", "gender", *ALL_FEATURES]

_PREPROCESSING_CTES = f"""
    WITH numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, * FROM ({FEATURE_TABLE})
    ), raw AS MATERIALIZED (
        SELECT row_id, origin, user_id, merchant_id,
               IF(origin = 'train', coalesce(label, 0), NULL) AS label,
               unnest({_RAW_FEATURES}) AS feature,
               unnest([{", ".join(f"{name}::DOUBLE" for name in _RAW_FEATURES)}]) AS value
        FROM numbered
    ), edges AS (
        SELECT feature, list_sort(list_distinct([
                   v[p // 5 + 1] + (v[(p + 4) // 5 + 1] - v[p // 5 + 1]) * (p % 5) / 5
                   FOR p IN [i * (len(v) - 1) FOR i IN range(6)]])) AS edges
        FROM (SELECT feature, list(value ORDER BY value) AS v FROM raw
              WHERE feature IN {BINNED_FEATURES} GROUP BY feature)
    ), binned AS (
        SELECT raw.* REPLACE (feature || '_binned' AS feature,
                              len([e FOR e IN edges.edges[2:-2] IF e <= raw.value]) AS value)
        FROM raw JOIN edges USING (feature) WHERE len(edges.edges) > 1
    ), cells AS (
        SELECT *, feature IN ('age_range', 'gender') AS categorical FROM raw
        UNION ALL SELECT *, true FROM binned
        UNION ALL SELECT * REPLACE (feature || '_log1p' AS feature, ln(1 + value) AS value), false
                  FROM raw WHERE feature IN {LOG_FEATURES}
    ), variances AS (
        SELECT feature, var_pop(value) FILTER (origin = 'train') AS train_variance
        FROM cells WHERE NOT categorical GROUP BY feature
    ), screen AS (
        SELECT *, coalesce(train_variance > 0.01 OR max(train_variance) OVER () <= 0.01, true)
                      AS kept
        FROM variances
    ), statuses AS (
        SELECT feature, categorical,
               CASE WHEN feature IN (SELECT feature FROM screen WHERE NOT kept) THEN 'low_variance'
                    WHEN feature || '_binned' IN (SELECT feature FROM binned)
                      OR feature || '_log1p' IN (SELECT feature FROM screen WHERE kept)
                        THEN 'replaced'
                    ELSE 'input' END AS status
        FROM (SELECT DISTINCT feature, categorical FROM cells)
    ), inputs AS (
        SELECT * FROM cells WHERE feature IN (SELECT feature FROM statuses WHERE status = 'input')
    )"""

BIN_EDGES = f"""{_PREPROCESSING_CTES}
    SELECT feature, bin_no::INT AS bin_no,
           edges[bin_no + 1] AS lower_edge, edges[bin_no + 2] AS upper_edge,
           (SELECT count(*) FROM binned
            WHERE binned.feature = bins.feature || '_binned' AND value = bins.bin_no) AS row_count
    FROM (SELECT *, unnest(range(len(edges.edges) - 1)) AS bin_no FROM edges) AS bins"""

BINNED_COUNTS = f"""{_PREPROCESSING_CTES}
    SELECT origin, user_id, merchant_id,
           {", ".join(f"max(value) FILTER (feature = '{name}')::BIGINT AS {name}"
                      for name in BINNED_FEATURES)},
           {", ".join(f"max(value) FILTER (feature = '{name}_binned')::INT AS {name}_binned"
                      for name in BINNED_FEATURES)}
    FROM cells GROUP BY row_id, origin, user_id, merchant_id"""

LOG_SCALED_COUNTS = f"""
    SELECT origin, user_id, merchant_id,
           {", ".join(f"ln(1 + {name}) AS {name}_log1p" for name in LOG_FEATURES)}
    FROM ({FEATURE_TABLE})"""

VARIANCE_SCREEN = f"{_PREPROCESSING_CTES} SELECT * FROM screen"

INPUT_LIST = f"""{_PREPROCESSING_CTES}
    SELECT *, IF(status = 'input', row_number() OVER (PARTITION BY status ORDER BY feature) - 1,
                 NULL)::INT AS input_no
    FROM statuses"""

INPUT_VECTORS = f"""{_PREPROCESSING_CTES}
    SELECT origin, user_id, merchant_id, label, list(value ORDER BY feature) AS inputs
    FROM inputs GROUP BY row_id, origin, user_id, merchant_id, label"""

ANOVA_RANKING = f"""{_PREPROCESSING_CTES}, deviations AS (
        SELECT *, avg(value) OVER (PARTITION BY feature, label) AS class_mean,
                  avg(value) OVER (PARTITION BY feature) AS grand_mean
        FROM inputs WHERE origin = 'train'
    ), squares AS (
        SELECT feature, count(*) AS n, count(DISTINCT label) AS g,
               count(DISTINCT value) AS variants, count(DISTINCT (label, value)) AS class_variants,
               sum((class_mean - grand_mean) ** 2) AS across,
               sum((value - class_mean) ** 2) AS inside
        FROM deviations GROUP BY feature
    ), scores AS (
        SELECT feature, CASE WHEN g < 2 OR n = g OR variants = 1 THEN NULL
                             WHEN class_variants = g THEN 'infinity'::DOUBLE
                             ELSE printf('%.10e', (across / (g - 1)) / (inside / (n - g)))::DOUBLE
                        END AS f_score
        FROM squares
    )
    SELECT *, (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INT AS f_rank,
           f_rank <= 100 AS kept
    FROM scores"""

SINGLE_FEATURE_AUC = f"""{_PREPROCESSING_CTES}, ranked AS (
        SELECT feature, label = 1 AS positive,
               rank() OVER (PARTITION BY feature ORDER BY round(value, 6))
                   + (count(*) OVER (PARTITION BY feature, round(value, 6)) - 1) / 2 AS mid_rank
        FROM raw WHERE origin = 'train' AND feature NOT IN ('age_range', 'gender')
    )
    SELECT feature, count(*) FILTER (positive) AS positives,
           count(*) FILTER (NOT positive) AS negatives,
           coalesce((sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
                    / nullif(positives * negatives, 0), 0.5) AS auc
    FROM ranked GROUP BY feature"""

MATRIX_SUMMARY = f"""{_PREPROCESSING_CTES}
    SELECT matrix, column_name, count(*) AS row_count, sum(value) AS total,
           min(value) AS min_value, max(value) AS max_value
    FROM (SELECT origin || '_x' AS matrix, feature AS column_name, value FROM inputs
          UNION ALL
          SELECT 'train_y', 'label', coalesce(label, 0) FROM numbered WHERE origin = 'train')
    GROUP BY matrix, column_name"""
