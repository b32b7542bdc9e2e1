"""Named jobs: each reads the banking tables from a data folder and runs one dataflow.

Every job has the signature ``job(spark, data_dir, ...)`` and returns a
DataFrame.  Jobs that must write (staging copies, datasets, quarantine tables)
write below the session's work folder (see ``pesolens.session.workspace``) and
return what they wrote, read back from storage.
"""
