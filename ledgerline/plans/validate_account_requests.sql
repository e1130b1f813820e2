SELECT * FROM validated_requests
