coalesce(sum($value), 0)::DECIMAL(38, 2)
