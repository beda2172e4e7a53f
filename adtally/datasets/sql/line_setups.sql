SELECT * FROM typed_bookings
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) = 1
