SELECT * FROM replayed_positions
