SELECT seq, symbol,
       if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(close), close, NULL) AS close,
       if(isfinite(adj_close), adj_close, NULL) AS adj_close,
       if(isfinite(volume), volume, NULL) AS volume
FROM raw_bars
