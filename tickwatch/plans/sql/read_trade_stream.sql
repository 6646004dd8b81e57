SELECT * FROM trade_messages
