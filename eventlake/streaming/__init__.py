"""The lake's jobs fed by a stream of landing files.

A landing folder receives one file per load, holding that load's landing lines
(``file_name, line_no, landed_at, line``). Spark's file source consumes each file once, oldest
modification time first, and records progress in a checkpoint folder, so a stopped job resumes
where it left off. Each micro-batch is folded into the lake with ``foreachBatch``; every fold is
idempotent, so a batch replayed after a failure changes nothing.
"""
