"""DuckDB reference SQL for exact k-NN, using a brute-force comparison of all test and training images."""

_NEIGHBOURS_CTE = """
images AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY image_id) % 4 = 0 AS held_out FROM digit_images),
cells AS (SELECT image_id, label, held_out, unnest(pixels) AS ink, unnest(range(64)) AS pixel_no FROM images),
moments AS (SELECT pixel_no, avg(ink) AS mean, stddev_pop(ink) AS std FROM cells WHERE NOT held_out GROUP BY ALL),
scaled AS (
    SELECT image_id, label, held_out, list(IF(std = 0, 0, (ink - mean) / std) ORDER BY pixel_no) AS point
    FROM cells JOIN moments USING (pixel_no) GROUP BY ALL
),
distances AS (
    SELECT q.image_id, q.label, t.image_id AS neighbour_id, t.label AS neighbour_label,
        list_distance(q.point, t.point) AS distance
    FROM scaled q JOIN scaled t ON q.held_out AND NOT t.held_out
),
neighbours AS (
    SELECT *, row_number() OVER w AS place, IF(first(distance) OVER w = 0, (distance = 0)::INT, 1 / distance) AS weight
    FROM distances WINDOW w AS (PARTITION BY image_id ORDER BY distance, neighbour_id) QUALIFY place <= 25
)"""

KNN_DIGIT_CLASSIFICATION_SQL = f"""
WITH {_NEIGHBOURS_CTE},
votes AS (
    SELECT image_id, neighbour_label, count(*) AS heads, sum(weight) AS weight
    FROM neighbours WHERE place <= 5 GROUP BY ALL
),
winners AS (
    SELECT image_id, first(neighbour_label ORDER BY heads DESC, neighbour_label) AS uniform_prediction,
        first(neighbour_label ORDER BY weight DESC, neighbour_label) AS weighted_prediction
    FROM votes GROUP BY image_id
)
SELECT image_id, label, neighbour_id AS nearest_id, distance AS nearest_distance,
    uniform_prediction, weighted_prediction
FROM neighbours JOIN winners USING (image_id) WHERE place = 1
"""

KNN_NEIGHBOUR_SWEEP_SQL = f"""
WITH {_NEIGHBOURS_CTE},
counts AS (SELECT unnest([1, 2, 3, 5, 7, 9, 15, 25]) AS neighbour_count),
votes AS (
    SELECT neighbour_count, image_id, label, neighbour_label, sum(weight) AS weight
    FROM neighbours JOIN counts ON place <= neighbour_count GROUP BY ALL
),
winners AS (
    SELECT neighbour_count, image_id, label, first(neighbour_label ORDER BY weight DESC, neighbour_label) AS predicted
    FROM votes GROUP BY ALL
)
SELECT neighbour_count, count(image_id) AS test_rows, count(*) FILTER (predicted = label) AS correct_rows,
    correct_rows / nullif(test_rows, 0) AS accuracy
FROM counts LEFT JOIN winners USING (neighbour_count) GROUP BY neighbour_count
"""
