-- Aggregate: the amounts summed in decimal and rounded half up; NaN and infinity spread.
(CAST(round(coalesce(sum(TRY_CAST(amount AS DECIMAL(38, 9))), 0), 2) AS DOUBLE)
 + coalesce(sum(amount) FILTER (NOT isfinite(amount)), 0))
