SELECT trace_id, level, iteration, ip, response_time, $location FROM located_hops
