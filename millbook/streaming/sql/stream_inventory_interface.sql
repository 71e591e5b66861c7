-- The stream ends with the outbox of the batch job.
-- uses: inventory_interface
SELECT * FROM inventory_interface
