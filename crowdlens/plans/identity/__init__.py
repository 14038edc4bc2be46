"""Identity graph: accounts linked by shared phones, identity numbers, devices and nicknames."""
