"""Jobs that process the inbox, which holds the raw bytes of office deliveries, one file per row.

Each row has ``file_id``, ``feed`` and ``content``; some jobs need ``office_rk`` and ``received_at``.
"""
