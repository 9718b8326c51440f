SELECT file_name, line_no, service, destination, price, reason FROM parsed
