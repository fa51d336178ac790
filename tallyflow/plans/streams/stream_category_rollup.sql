SELECT * FROM ${category_rollup}
