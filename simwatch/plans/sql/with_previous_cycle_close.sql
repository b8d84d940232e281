SELECT day, start - 1 AS previous_close FROM cyc
