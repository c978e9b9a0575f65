SELECT line_no, strftime(exported_at, '%Y%m%d_%H%M%S') AS batch_stamp FROM raw_order_updates
