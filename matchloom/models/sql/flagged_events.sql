-- Every event with the kinds that it is of.
SELECT *,
    event_type = 'Pressure' AS is_pressure,
    event_type = 'Pass' AND under_pressure AS is_pressed_pass,
    coalesce(event_type = 'Carry' AND dx > 0 AND isfinite(carry_length) AND carry_length >= 9.11::DOUBLE, false)
        AS is_progressive_carry
FROM (
    SELECT *,
        carry_end_location[1] - start_location[1] AS dx,
        carry_end_location[2] - start_location[2] AS dy,
        sqrt(dx * dx + dy * dy) AS carry_length
    FROM event_feed
)
