SELECT seq, topic, payload FROM telemetry_messages WHERE topic IN ('health_access', 'health_core')
