SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_ms) = 1
