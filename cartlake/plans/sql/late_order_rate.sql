SELECT percentual_pedidos_atrasados FROM late_order_summary
