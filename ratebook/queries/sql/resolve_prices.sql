SELECT * FROM batch_prices
