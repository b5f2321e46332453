"""DuckDB reference queries for the balancing jobs that involve no random sampling."""

CLASS_WEIGHTS = """
    SELECT *, CASE WHEN label = 1 AND bool_and(label IN (0, 1)) OVER ()
                   THEN count(*) FILTER (label = 0) OVER () / count(*) FILTER (label = 1) OVER ()
                   ELSE 1 END::DOUBLE AS weight
    FROM (SELECT user_id, merchant_id, coalesce(label, 0) AS label FROM train_pairs)"""
