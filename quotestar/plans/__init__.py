"""Job plans: the warehouse loader and the (spark, data_dir) jobs built on the operators."""
