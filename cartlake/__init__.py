"""A medallion (Bronze, Silver, Gold) data lake for marketplace orders, with downstream reports and models."""
