-- over: retail_layers
SELECT * FROM match_returns
