-- Where the master dataset ends in each partition.
SELECT topic, kafka_partition, max(until_number) AS saved_offset
FROM numbered_master
GROUP BY ALL
