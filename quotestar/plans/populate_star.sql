-- One run of the star transform over the staging tables, for SQL users.
-- {star} and {staging} are the two databases; the five tables and the staging views exist.
-- Each run inserts all dates (with new keys), lookups and facts again.
BEGIN
  DECLARE highest_key INT;
  SET highest_key = (SELECT coalesce(max(date_key), 0) FROM {star}.date_dimension);

  INSERT INTO {star}.date_dimension
  WITH traded AS (
    SELECT trade_date FROM {staging}.stock_data_staging
    UNION
    SELECT trade_date FROM {staging}.index_data_staging
  )
  SELECT highest_key + row_number() OVER (ORDER BY trade_date NULLS LAST),
         trade_date, day(trade_date), month(trade_date), quarter(trade_date), year(trade_date)
  FROM traded;

  INSERT INTO {star}.stock_dimension
  SELECT DISTINCT symbol, name, industry, sector FROM {staging}.company_info_staging;

  INSERT INTO {star}.market_index_dimension
  SELECT DISTINCT symbol, name, description FROM {staging}.indices_info_staging;

  -- The date dimension has one row per day and run, so it is safe to broadcast.
  INSERT INTO {star}.stock_price_fact
  SELECT /*+ BROADCAST(d) */ d.date_key, b.symbol, b.open, b.close, b.high, b.low, b.volume
  FROM {staging}.stock_data_staging AS b JOIN {star}.date_dimension AS d ON d.calendar_date = b.trade_date;

  INSERT INTO {star}.market_index_fact
  SELECT /*+ BROADCAST(d) */ d.date_key, b.symbol, b.open, b.close, b.high, b.low, b.volume
  FROM {staging}.index_data_staging AS b JOIN {star}.date_dimension AS d ON d.calendar_date = b.trade_date;
END
