SELECT instalment_id, if(start_ts < due_ts, 'in arrears', 'in advance or undated') AS terms FROM instalments
