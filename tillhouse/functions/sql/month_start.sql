date_trunc('month', $value)::DATE
