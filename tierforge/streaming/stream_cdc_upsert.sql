SELECT * EXCLUDE (op) FROM ${winning_messages} WHERE op <> 'd'
