"""Ready-to-run queries: functions of a session and a folder of tables, one module per area.

They only wire tables to jobs and reports. Those that write take an ``output`` folder; without one
they make a trial run in the checkpoint folder. None of them changes the folder that it reads.
"""
