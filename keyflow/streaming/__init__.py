"""Continuous forms of the jobs over topic folders read as streams.

Every query is checkpointed, so a stopped job resumes where its last
committed micro-batch ended.  Jobs with several outputs write them from
``foreachBatch`` into folders named by the batch id: a batch replayed after
a failure overwrites its own folders, so each record lands exactly once.
"""
