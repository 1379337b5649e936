SELECT * FROM log_records WHERE retrieval_stage = 'api_client.rb'
