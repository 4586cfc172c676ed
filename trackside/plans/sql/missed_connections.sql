SELECT a.journey_ref, stop_ref, d.journey_ref AS onward_journey_ref,
       d.aimed_departure_s - a.aimed_arrival_s AS planned_gap_s,
       d.departure_s - a.arrival_s AS expected_gap_s, expected_gap_s < 120 AS missed
FROM calls AS a JOIN calls AS d USING (stop_ref)
WHERE a.line_ref <> d.line_ref AND planned_gap_s BETWEEN 120 AND 1800
QUALIFY row_number() OVER (
    PARTITION BY a.journey_ref, stop_ref ORDER BY d.aimed_departure_s, d.journey_ref) = 1
