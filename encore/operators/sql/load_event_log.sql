SELECT * FROM multi_event
