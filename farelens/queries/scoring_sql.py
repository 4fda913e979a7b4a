"""DuckDB reference SQL for the scoring, labelling and explanation queries that use the saved forests."""

from farelens.queries.common_sql import (
    BATCH_CTES,
    FEATURE_LIST,
    FEATURE_CTES,
    LABELLED_CTES,
    LABEL_COLUMNS,
    SCORED_CTES,
    clean_trips_sql,
    count_if_sql,
    forest_ctes,
    percentile,
    round_sql,
    scored,
    with_zscores_sql,
)

SCORE_TRIPS = f"WITH {SCORED_CTES} SELECT unique_key, trip_date, path_length, raw_score FROM scored"

ANOMALY_THRESHOLDS = f"WITH {SCORED_CTES} " + " UNION ALL ".join(
    f"""SELECT {pct}::BIGINT AS contamination_pct, count(*) AS trips, max(score_offset) AS score_offset,
            {count_if_sql("raw_score < score_offset")} AS anomalies
        FROM (SELECT raw_score, (SELECT {percentile("raw_score", str(pct))} FROM scored) AS score_offset FROM scored)"""
    for pct in (1, 2, 5, 10)
)

LABEL_ANOMALIES = f"""
    WITH {LABELLED_CTES}
    SELECT unique_key, trip_date::TIMESTAMP AS trip_date, fare, trip_miles, avg_speed_mph, fare_per_mile, anomaly_score,
        is_anomaly, payment_type, company, pickup_community_area, dropoff_community_area
    FROM labelled"""

SCORE_NEW_TRIPS = f"""
    WITH {SCORED_CTES}, {BATCH_CTES},
    new_clean AS ({clean_trips_sql("march_inserts")}),
    new_features AS ({with_zscores_sql("new_clean")}),
    {scored("new_scored", "new_features")}
    SELECT unique_key, trip_date, company, fare, {LABEL_COLUMNS} FROM new_scored"""

COMPARE_MODEL_VERSIONS = f"""
    WITH {FEATURE_CTES}, {forest_ctes("true")}, {scored("scored", "scorable")},
    cutoffs AS (SELECT model_version, {percentile("raw_score")} AS score_offset FROM scored GROUP BY model_version),
    newest AS (
        SELECT point, raw_score AS newest_score, raw_score < score_offset AS newest_flag
        FROM scored_scores JOIN cutoffs USING (model_version)
        WHERE model_version = (SELECT max(model_version) FROM forest_nodes)),
    paired AS (FROM scored JOIN cutoffs USING (model_version) JOIN newest USING (point))
    SELECT model_version, count(raw_score) AS trips, {count_if_sql("raw_score < score_offset")} AS anomalies,
        {count_if_sql("raw_score < score_offset AND newest_flag")} AS shared_anomalies,
        {count_if_sql("(raw_score < score_offset) <> newest_flag")} AS label_changes,
        avg(abs(raw_score - newest_score)) AS mean_abs_difference,
        if(count(DISTINCT raw_score) > 1 AND count(DISTINCT newest_score) > 1, corr(raw_score, newest_score), NULL)
            AS score_correlation
    FROM (SELECT DISTINCT model_version FROM roots) LEFT JOIN paired USING (model_version) GROUP BY model_version"""

FOREST_SIZE_SWEEP = f"""
    WITH {LABELLED_CTES},
    sizes AS (SELECT unnest([10, 25, 50, 75, 100])::BIGINT AS trees),
    partial_scores AS (
        SELECT trees, point, -pow(2, -(sum(length)::DOUBLE / count(*)) / max(typical)) AS partial_score
        FROM scored_leaves JOIN roots USING (model_version, tree_id) JOIN sizes ON tree_id < trees
        GROUP BY trees, point),
    paired AS MATERIALIZED (FROM labelled JOIN partial_scores USING (point)),
    cutoffs AS (SELECT trees, {percentile("partial_score")} AS score_offset FROM paired GROUP BY trees)
    SELECT trees, score_offset, {count_if_sql("partial_score < score_offset")} AS anomalies,
        {count_if_sql("partial_score < score_offset AND is_anomaly = 1")} AS shared_anomalies,
        avg(abs(partial_score - raw_score)) AS mean_abs_difference
    FROM sizes LEFT JOIN cutoffs USING (trees) LEFT JOIN paired USING (trees) GROUP BY trees, score_offset"""

_FEATURE_INDICES = range(len(FEATURE_LIST))
_LEAF_BOUNDS = ", ".join(
    f"""coalesce(max(threshold) FILTER (WHERE feature = {f} AND went_right), '-inf') AS low_{f},
        coalesce(min(threshold) FILTER (WHERE feature = {f} AND NOT went_right), 'inf') AS high_{f},
        coalesce(product(share) FILTER (WHERE feature = {f}), 1) AS share_{f}"""
    for f in _FEATURE_INDICES
)
_COALITION_VALUE = " * ".join(
    f"if(known & {1 << f} = 0, share_{f}, 1)" for f in _FEATURE_INDICES
)
_SHAPLEY_WEIGHTS = ", ".join(
    f"""CASE WHEN known & {1 << f} > 0 THEN factorial(members - 1) * factorial(7 - members)
        ELSE -factorial(members) * factorial(6 - members) END / 5040e0 AS weight_{f}"""
    for f in _FEATURE_INDICES
)
_IN_BOUNDS_MASK = " + ".join(
    f"if(point[{f + 1}] > low_{f} AND point[{f + 1}] <= high_{f}, {1 << f}, 0)"
    for f in _FEATURE_INDICES
)

# Exact Shapley values over all 128 coalitions. A leaf contributes to a coalition's value if the trip is within the
# leaf's bounds for every feature in the coalition, so sums are computed once per leaf and in-bounds feature mask.
_SHAPLEY_CTES = f"""{LABELLED_CTES},
    leaves AS (
        SELECT tree_id, node_id AS leaf, node_depth, (node_depth + unbuilt)::DOUBLE AS length
        FROM forest WHERE feature < 0),
    steps AS (
        SELECT climbs.tree_id, leaf, parent.feature, parent.threshold, child.node_id % 2 = 1 AS went_right,
            child.n_rows / parent.n_rows AS share
        FROM (SELECT tree_id, leaf, leaf >> unnest(range(node_depth)) AS node_id FROM leaves) AS climbs
        JOIN forest AS child USING (tree_id, node_id)
        JOIN forest AS parent ON parent.tree_id = climbs.tree_id AND parent.node_id = climbs.node_id // 2),
    boxes AS MATERIALIZED (
        SELECT tree_id, leaf, length / (SELECT count(*) FROM roots) AS part, {_LEAF_BOUNDS}
        FROM leaves LEFT JOIN steps USING (tree_id, leaf) GROUP BY tree_id, leaf, length),
    coalitions AS MATERIALIZED (
        SELECT inside, known, bit_count(known)::INT AS members, {_SHAPLEY_WEIGHTS}
        FROM range(128) AS a(inside) JOIN range(128) AS b(known) ON known & inside = known),
    leaf_values AS MATERIALIZED (
        SELECT tree_id, leaf, inside, {", ".join(f"sum(weight_{f} * part * {_COALITION_VALUE}) AS phi_{f}" for f in _FEATURE_INDICES)}
        FROM boxes JOIN coalitions ON true GROUP BY tree_id, leaf, inside),
    points AS MATERIALIZED (SELECT row_number() OVER () AS point_id, point FROM scored_scores),
    point_values AS (
        SELECT point_id, [{", ".join(f"sum(phi_{f})" for f in _FEATURE_INDICES)}] AS phi
        FROM (SELECT point_id, tree_id, leaf, {_IN_BOUNDS_MASK} AS inside FROM points JOIN boxes ON true)
        JOIN leaf_values USING (tree_id, leaf, inside) GROUP BY point_id),
    explained AS (FROM labelled JOIN points USING (point) JOIN point_values USING (point_id))"""

SHAPLEY_VALUES = f"""
    WITH {_SHAPLEY_CTES}
    SELECT unique_key, trip_date,
        (SELECT sum(part * {" * ".join(f"share_{f}" for f in _FEATURE_INDICES)}) FROM boxes) AS base_value, path_length,
        {", ".join(f"phi[{f + 1}] AS phi_{name}" for f, name in enumerate(FEATURE_LIST))}
    FROM explained"""

EXPLAIN_ANOMALIES = f"""
    WITH {_SHAPLEY_CTES}
    SELECT unique_key, trip_date, company, anomaly_score,
        {FEATURE_LIST}[ranking[1]] AS first_feature, phi[ranking[1]] AS first_phi,
        {FEATURE_LIST}[ranking[2]] AS second_feature, phi[ranking[2]] AS second_phi
    FROM (SELECT *, list_grade_up(phi) AS ranking FROM explained WHERE is_anomaly = 1)"""

SHAPLEY_DEPENDENCE = f"""
    WITH {_SHAPLEY_CTES}
    SELECT feature, floor(value)::BIGINT AS value_bin, count(*) AS trips, avg(effect) AS mean_phi,
        avg(abs(effect)) AS mean_abs_phi
    FROM (SELECT unnest({FEATURE_LIST}) AS feature, unnest(point) AS value, unnest(phi) AS effect FROM explained)
    GROUP BY ALL"""

PLANTED_FRAUD_RECALL = f"""
    WITH {SCORED_CTES},
    faults AS (
        FROM unnest(['fare', 'trip_miles', 'trip_seconds']) AS measures(measure),
            unnest([2, 5]::BIGINT[]) AS factors(factor)),
    inflated AS (
        SELECT measure, factor, trip_hour, day_of_week, raw_score >= (FROM cutoff) AS normal,
            fare * if(measure = 'fare', factor, 1) AS fare,
            trip_miles * if(measure = 'trip_miles', factor, 1) AS trip_miles,
            trip_seconds::DOUBLE * if(measure = 'trip_seconds', factor, 1) AS trip_seconds
        FROM scored, faults),
    derived AS (
        SELECT *, {round_sql("trip_miles / (trip_seconds / 3600e0)")} AS avg_speed_mph,
            {round_sql("fare / trip_miles")} AS fare_per_mile
        FROM inflated),
    copy_features AS ({with_zscores_sql("derived")}),
    {scored("copies", "copy_features")},
    ranked AS (
        SELECT *, (count(original) OVER downwards + count(original) OVER () - count(original) OVER upwards) / 2 AS above
        FROM (
            SELECT measure, factor, normal, raw_score FROM copies
            UNION ALL BY NAME SELECT raw_score, true AS original FROM scored)
        WINDOW downwards AS (ORDER BY raw_score DESC), upwards AS (ORDER BY raw_score))
    SELECT measure, factor, count(raw_score) AS trips, {count_if_sql("normal")} AS normal_trips,
        {count_if_sql("normal AND raw_score < (FROM cutoff)")} AS caught_trips,
        caught_trips / nullif(normal_trips, 0) AS catch_rate, sum(above) / trips / trips AS auc
    FROM faults LEFT JOIN ranked USING (measure, factor) GROUP BY measure, factor"""
