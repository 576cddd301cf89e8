{{expected_deliveries}}
