-- Messages and distinct payloads per topic text.
SELECT topic, count(*) AS messages, count(DISTINCT value) AS distinct_values FROM topic_messages GROUP BY topic
