SELECT * FROM feed_facts
