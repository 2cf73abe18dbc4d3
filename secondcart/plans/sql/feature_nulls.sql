-- One row per feature table row and column, saying whether the cell is null.
-- uses: feature_table
WITH described AS (
    SELECT
        order_id,
        [UNPACK(alias(COLUMNS(*)))] AS names,
        {
            is_text: typeof(COLUMNS(* EXCLUDE (order_id))) = 'VARCHAR',
            is_null: COLUMNS(* EXCLUDE (order_id)) IS NULL
        }
    FROM feature_table
)
SELECT order_id, column_name, list_position(names, column_name) AS position, cell.*
FROM described
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (order_id, names))))
