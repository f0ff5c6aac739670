SELECT layer, flow_name, processed_records FROM processed_records_by_layer
